"""Personal data in texts: fixed formats, and identifiers found by their context.

Four kinds have a format of their own and are found by pattern and checksum.
They also seed a search for identifiers that have none, as do long hexadecimal
keys behind a label, such as access tokens.  The label or the words before a known
entity form a lexical pattern, patterns and the values they introduce form a
graph, and Spark scores both in turns.  A pattern is trusted as far as the values
that it introduces are, and a value as far as its best pattern.  What a trusted
label introduces is an identifier, whatever its format and length.  Trusted words
without a label are less certain, so only values with at least four digits and at
most 80 characters count behind them.
"""

from __future__ import annotations

import re
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import in_slices
from paddock.sources.storage import checkpoint_frame

#: Kinds in the order in which spans with the same start are listed.  The last
#: one is for identifiers that their context gives away.
KINDS = ("email", "ip", "card", "phone", "identifier")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]++")
#: What gives a value its name: a word with a colon or an equals sign.
_LABEL = re.compile(r"([^\W\d]\w*)\s*[:=]\s*[\"'(\[]*\Z")
#: Where a labelled value may start.
_SIGN = re.compile(r"(?<=[\w\s])[:=](?!//)\s*+[(\[]*+[\"']?+")
_VALUE = re.compile(r"[^\s\"]*+")
_OWN_LABEL = re.compile(r"[^\W\d]\w{2,}[:=](?!/)")
#: A random key: known as an identifier when a label introduces it.
_KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{16,}$"
_EDGES = "\"'`.,;:!?()[]{}<>=«»“”"
#: A value without a label that is longer than this is not an identifier.
_LONGEST = 80
_SCHEMA = ("row bigint, doc_id {id}, spans array<struct<start:int,kind:int,end:int>>, "
           "found array<struct<start:int,end:int,pattern:string,value:string,seed:boolean>>")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all entities with a fixed format, sorted.  Matches
    of a kind are leftmost and do not overlap; each is found in linear time."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, done))
        at = text.find("@", done)
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = list(_NUMBER.finditer(text, run.start(), run.end()))
            for i in range(0, len(parts) - 3, 4):
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255
                       for p in parts[i:i + 4]):
                    spans.append((parts[i].start(), 1, parts[i + 3].end()))
    for run in _DIGITS.finditer(text):
        if run.end() - run.start() >= 12:
            digits = run[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((run.start(), 2, run.end()))
    for run in _PHONE.finditer(text):
        if 9 <= sum(map(len, _NUMBER.findall(run[0]))) <= 15:
            spans.append((run.start(), 3, run.end()))
    return sorted(spans)


def _token(text: str, start: int, end: int) -> tuple[int, int]:
    """The value around a place: what stands between white space or quotation
    marks, without its label and the punctuation and brackets at its ends."""
    low, high = max(0, start - _LONGEST), min(len(text), end + _LONGEST)
    while start > low and not (text[start - 1].isspace() or text[start - 1] == '"'):
        start -= 1
    while end < high and not (text[end].isspace() or text[end] == '"'):
        end += 1
    if label := _OWN_LABEL.match(text, start, end):
        start = label.end()
    return _trim(text, start, end)


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGES:
        start += 1
    while end > start and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def _pattern(text: str, start: int) -> str:
    """The label of a place, or else the two words before it, in lower case,
    digits as 0."""
    before = text[max(0, start - 60):start].lower()
    if label := _LABEL.search(before):
        return _NUMBER.sub("0", label[1]) + ":"
    words = re.findall(r"\w+", before)
    return _NUMBER.sub("0", " ".join(words[-2:]))


def _labelled(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """(start, end, pattern, value, seed) of all values behind a label that are
    no known entity.  The label stands at the start of a word.  Digits amid a
    longer key can look like a known entity by chance."""
    out = []
    done = first = 0

    def known(start, end, span):
        low, _, high = span
        return low <= start and end <= high or not (
            text[max(start, low - 1):low].isalnum() or text[high:min(end, high + 1)].isalnum())

    for sign in _SIGN.finditer(text):
        if sign.start() < done:
            continue
        low = max(0, sign.end() - 60)
        label = _LABEL.search(text[low:sign.end()])
        if not label or (at := low + label.start()) and not (text[at - 1].isspace() or text[at - 1] in _EDGES):
            continue
        done = _VALUE.match(text, sign.end()).end()
        start, end = _trim(text, sign.end(), done)
        while first < len(spans) and spans[first][2] <= start:
            first += 1
        over = takewhile(lambda span: span[0] < end, map(spans.__getitem__, range(first, len(spans))))
        if start < end and not any(known(start, end, span) for span in over if span[2] > start):
            out.append((start, end, _pattern(text, sign.end()), text[start:end], False))
    return out


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """(start, end, pattern, value, seed) of the known entities, of every other
    value behind a label, and of the remaining values with at least four digits."""
    out = [(start, end, _pattern(text, start), text[start:end], True) for start, _, end in spans]
    out += _labelled(text, spans)
    done = 0
    taken = iter(sorted(c[:2] for c in out))
    span = next(taken, None)
    for digits in _NUMBER.finditer(text):
        if digits.start() < done:
            continue
        start, end = _token(text, digits.start(), digits.end())
        done = max(end, digits.end())
        while span and span[1] <= start:
            span = next(taken, None)
        if span and span[0] < end or end - start > _LONGEST:
            continue
        value = text[start:end]
        if sum(map(len, _NUMBER.findall(value))) >= 4:
            out.append((start, end, _pattern(text, start), value, False))
    return out


def trusted_patterns(found: DataFrame, rounds: int, trust: float, support: int) -> DataFrame:
    """The patterns that introduce known entities and little else.

    ``found`` has ``pattern``, ``value`` and ``seed``.  In each round a pattern's
    score is the mean trust in its distinct values, and a value that is no seed is
    trusted like its best pattern that has at least ``support`` trusted values.
    Keys that a label introduces count as known.
    """
    known = F.col("seed") | (F.col("pattern").endswith(":") & F.col("value").rlike(_KEY))
    graph = checkpoint_frame(found.where("pattern <> ''").groupBy("pattern", "value")
                             .agg(F.max(known).cast("double").alias("seed")))
    values = graph.groupBy("value").agg(F.max("seed").alias("score"))
    patterns = None
    for _ in range(rounds):
        patterns = checkpoint_frame(
            graph.join(values, "value").groupBy("pattern")
            .agg(F.avg("score").alias("score"), F.sum("score").alias("known"))
            .where((F.col("score") >= trust) & (F.col("known") >= support)).select("pattern", "score"))
        values = (graph.join(patterns, "pattern", "left").groupBy("value")
                  .agg(F.greatest(F.max("seed"), F.coalesce(F.max("score"), F.lit(0.0))).alias("score")))
    return patterns.select("pattern")


def find_personal_data(docs: DataFrame, rounds: int = 3, trust: float = 0.6, support: int = 5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds personal data in every whole text.

    Returns one row per row of ``docs``: doc_id, ``base`` and ``spans``, arrays of
    (start, kind, end), sorted, in code points, the end exclusive.  ``kind``
    counts from 0 in ``KINDS``.  ``base`` holds the fixed formats, ``spans`` also
    the identifiers that their context gives away.  Null and empty texts have none.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    schema = _SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())

    def scan(batches):
        for batch in in_slices(batches):
            spans, found = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                own = base_spans(text)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in own])
                found.append([dict(zip(("start", "end", "pattern", "value", "seed"), c))
                              for c in candidates(text, own)])
            span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
            place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()),
                               ("value", pa.string()), ("seed", pa.bool_())])
            yield pa.record_batch({"row": batch.column("row"), "doc_id": batch.column("doc_id"),
                                   "spans": pa.array(spans, pa.list_(span)),
                                   "found": pa.array(found, pa.list_(place))})

    read = checkpoint_frame(docs.mapInArrow(scan, schema))
    found = read.select("row", F.inline("found"))
    patterns = trusted_patterns(found, rounds, trust, support)
    new = (found.where("not seed").join(patterns, "pattern").groupBy("row")
           .agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("new")))
    return (read.select("row", "doc_id", F.col("spans").alias("base")).join(new, "row", "left")
            .select("doc_id", "base", F.when(F.col("new").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "new"))).alias("spans")))
