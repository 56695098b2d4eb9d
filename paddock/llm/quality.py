"""Quality rules as a short-circuit cascade, in DataFrame functions only.

A rule rejects a text by itself.  On a sample, each rule's time and the share of
texts that it rejects are measured; the rules then run in the order of rejections
per second, and a text that one rule rejects reaches none of the later ones.  The
order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import checkpoint_frame

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
#: Words in a window that must not occur twice.
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def word_count(text: Column) -> Column:
    return _count(text, _WORD)


def word_characters(text: Column) -> Column:
    """Code points in words."""
    return F.length(text) - _count(text, _SPACE)


def symbol_count(text: Column) -> Column:
    return _count(text, r"[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(text: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the
    text, the first occurrence included."""
    def hashes(words):
        return F.when(F.size(words) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def covered(windows):
        """Words under the windows whose hash has a neighbour in sorted order."""
        twice = F.transform(
            F.filter(F.sequence(F.lit(0), F.size(windows) - 1),
                     lambda k: (F.get(windows, k)["h"] == F.get(windows, k + 1)["h"])
                     | ((k > 0) & (F.get(windows, F.greatest(k - 1, F.lit(0)))["h"]
                                   == F.get(windows, k)["h"]))),
            lambda k: F.get(windows, k)["at"])
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(twice), start, lambda a, at: F.struct(
            (a["words"] + at + WINDOW - F.greatest(at, a["end"])).alias("words"),
            (at + WINDOW).alias("end")))["words"]

    def total(windows):
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return (F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                       _let(F.sort_array(placed), covered)).otherwise(0))

    words = F.transform(F.regexp_extract_all(text, F.lit(f"({_WORD})"), F.lit(1)),
                        lambda word: F.xxhash64(word))
    return F.coalesce(_let(_let(words, hashes), total), F.lit(0)).cast("bigint")


#: Rules by name: each says whether it rejects a text.
RULES: dict[str, Callable[[Column], Column]] = {
    "too few words": lambda t: word_count(t) < 20,
    "repeated passages": lambda t: 100 * repeated_words(t) > 30 * word_count(t),
    "many symbols": lambda t: 10 * symbol_count(t) > word_count(t),
    "odd word length": lambda t: ((word_characters(t) < 2 * word_count(t))
                                  | (word_characters(t) > 15 * word_count(t))),
    "repeated lines": lambda t: 2 * duplicate_lines(t) > _count(t, r"[^\n]+"),
    "capitals": lambda t: 2 * _count(t, r"\p{Lu}") > _count(t, r"\p{L}"),
    "exclamations": lambda t: 10 * _count(t, r"[!?]") > 3 * word_count(t),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]],
                text_col: str = "text", sample_rows: int = 2000) -> list[str]:
    """The names of the rules, by rejections per second on the first
    ``sample_rows`` texts that Spark finds."""
    sample = checkpoint_frame(docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
                              .limit(sample_rows))
    sample.agg(F.sum(F.length("text"))).first()
    rates = {}
    for name, rejects in rules.items():
        started = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects(F.col("text")), F.lit(False)).cast("int"))).first()[0]
        rates[name] = (share or 0) / (time.perf_counter() - started)
    return sorted(rules, key=lambda name: -rates[name])


def first_rejection(text: Column, rules: dict[str, Callable[[Column], Column]],
                    order: list[str]) -> Column:
    """The first rule in the order that rejects the text, or null if none does.
    Null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name](text), F.lit(name))
    return verdict
