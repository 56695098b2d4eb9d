"""Phrases of two and three words that belong together, ranked per language.

A phrase scores by how often it occurs compared with the parts on both sides of its
weakest cut.  Phrases grow from their front, best first.  What a pair of words can still
grow into is bounded by the counts known so far: no longer phrase scores above the share
of the first word that the pair follows up, nor above the share of the last word that its
last pair makes up.  Only pairs above a level are extended, and the level sinks until
enough phrases above it are known to stay in every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.words import hash_words, in_slices, mix
from paddock.operators.grouped import top_k_per_group
from paddock.sources.storage import checkpoint_frame

#: Bytes of text whose phrases are counted together before they leave a task.
PART = 4 << 20
#: Entries (one byte each) of the table that tells the tasks which pairs to extend.
SLOTS = 1 << 22
SCALE = 1_000_000
#: Languages whose levels are sent to all tasks; more are joined by language.
BROADCAST_LANGUAGES = 100_000

#: What a pair of words is extended for.
_FRONT, _BACK, _SETTLE = 1, 2, 4
#: No UTF-8 text holds this byte; it stands for every mark between two pieces.
_MARK = b"\xff"
_FOLD = bytes(0xFF if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 * (65 <= c <= 90)
              for c in range(256))
_NO_BREAKS = np.zeros(256, dtype=bool)


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """(number of each word, distinct words, whether a word is a mark) of consecutive
    parts of all texts; no part ends within a piece."""
    data = _MARK.join(text.as_py() for text in texts.drop_null().cast(pa.binary())).translate(_FOLD)
    at = 0
    while at < len(data):
        end = data.find(_MARK, at + PART)
        end = len(data) if end < 0 else end
        part = data[at:end].replace(_MARK, b" \xff ").strip(b" ")
        at = end + 1
        if part:
            one = pa.array([part], pa.binary())
            chars = pa.Array.from_buffers(pa.string(), 1, one.buffers())
            words = pc.ascii_split_whitespace(chars).flatten().dictionary_encode()
            distinct = words.dictionary
            is_mark = pc.equal(pc.binary_length(distinct), 1).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(is_mark):
                is_mark[i] = distinct[int(i)].as_buffer().to_pybytes() == _MARK
            yield words.indices.to_numpy().astype(np.int64), distinct, is_mark


def _word_hashes(words: pa.Array) -> np.ndarray:
    return hash_words(words, _NO_BREAKS)[0]


def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The table entries of pairs, from the hashes of their words."""
    return mix(first * np.uint64(3) + mix(second)) % np.uint64(SLOTS)


def count_phrases(docs: DataFrame, extend: Broadcast | None = None) -> DataFrame:
    """(lang, w1, w2, w3, n): how often each word and each pair of words occurs in ``docs``
    (lang, text), and in a row without words how many words a language has.  With
    ``extend``, a table from ``_flag_table``, the phrases of three words that it wants."""

    def phrases(texts: pa.Array) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
        for words, distinct, is_mark in _parts(texts):
            size = len(distinct)
            pair_at = np.flatnonzero(~(is_mark[words[:-1]] | is_mark[words[1:]]))
            keys = words[pair_at] * size + words[pair_at + 1]
            if extend is None:
                single = np.bincount(words, minlength=size)
                single[is_mark] = 0
                found = np.flatnonzero(single)
                yield [], single.sum(keepdims=True)
                yield [distinct.take(pa.array(found))], single[found]
                pairs, counts = np.unique(keys, return_counts=True)
                yield [distinct.take(pa.array(ids)) for ids in (pairs // size, pairs % size)], counts
                continue
            pairs, numbers = np.unique(keys, return_inverse=True)
            hashes = _word_hashes(distinct)
            flags = extend.value[_slots(hashes[pairs // size], hashes[pairs % size])][numbers]
            follows = np.flatnonzero(np.diff(pair_at) == 1)
            front, back = flags[follows], flags[follows + 1]
            wanted = follows[((front & _FRONT > 0) & (back & _BACK > 0)) | ((front | back) & _SETTLE > 0)]
            triples, counts = np.unique(numbers[wanted] * size + words[pair_at[wanted] + 2], return_counts=True)
            pairs = pairs[triples // size]
            yield [distinct.take(pa.array(ids)) for ids in (pairs // size, pairs % size, triples % size)], counts

    def scan(batches):
        for batch in in_slices(batches, PART):
            languages = batch.column("lang")
            for lang in pc.unique(languages):
                for words, counts in phrases(batch.column("text").filter(pc.equal(languages, lang))):
                    words += [pa.nulls(len(counts), pa.string())] * (3 - len(words))
                    yield pa.record_batch([pa.repeat(lang, len(counts)), *words, pa.array(counts, pa.int64())],
                                          ["lang", "w1", "w2", "w3", "n"])

    found = docs.mapInArrow(scan, "lang string, w1 string, w2 string, w3 string, n bigint")
    return found.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"))


def _flag_table(pairs: DataFrame) -> Broadcast:
    """The flags of ``pairs`` (w1, w2, flags) in a table of fixed size.  Pairs that share an
    entry share their flags, so more may be extended than need be, never less."""

    def place(batches):
        for batch in batches:
            slots = _slots(_word_hashes(batch.column("w1")), _word_hashes(batch.column("w2")))
            yield pa.record_batch([pa.array(slots.astype(np.int32)), batch.column("flags")], ["slot", "flags"])

    found = (pairs.select("w1", "w2", "flags").mapInArrow(place, "slot int, flags int")
             .groupBy("slot").agg(F.bit_or("flags").alias("flags")).toArrow())
    table = np.zeros(SLOTS, dtype=np.uint8)
    table[found["slot"].to_numpy()] = found["flags"].to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(table)


def _score(count: str, left: str, right: str) -> Column:
    """count * count / (left * right) in millionths, rounded down, without overflow."""
    count, left, right = (f"cast({name} as decimal(19, 0))" for name in (count, left, right))
    return F.expr(f"{SCALE} * {count} * {count} div ({left} * {right})")


def _scored_pairs(counts: DataFrame) -> DataFrame:
    """All pairs with the counts of their words, their score, and the bounds for what they
    can be the front or the back of."""
    words = counts.where("w1 is not null and w2 is null")
    first = words.select("lang", "w1", F.col("n").alias("l"))
    second = words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r"))
    pairs = counts.where("w2 is not null").select("lang", "w1", "w2", F.col("n").alias("a"))
    return (pairs.join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
            .select("lang", "w1", "w2", "a", "l", "r", _score("a", "l", "r").alias("score"),
                    F.expr(f"{SCALE} * cast(a as decimal(19, 0)) div l").alias("front_bound"),
                    F.expr(f"{SCALE} * cast(a as decimal(19, 0)) div r").alias("back_bound")))


def _scored_triples(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words, cut where they score lowest, or else after the first word."""
    front = pairs.select("lang", "w1", "w2", F.col("a").alias("front"), F.col("l").alias("first"))
    back = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("back"),
                        F.col("r").alias("last"))
    cuts = [F.struct(_score("n", left, right).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
            for left, right in (("first", "back"), ("front", "last"))]
    return (counts.join(front, ["lang", "w1", "w2"]).join(back, ["lang", "w2", "w3"])
            .withColumn("cut", F.when(cuts[1]["score"] < cuts[0]["score"], cuts[1]).otherwise(cuts[0]))
            .select("lang", "w1", "w2", "w3", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))


def top_collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, absorbed: int = 50,
                     lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two and three words of every language, by score.

    Returns lang, rank, phrase, a (how often it occurs), l and r (how often the parts
    beside its weakest cut do), n (the words of the language) and score, which is
    a * a / (l * r) in millionths, rounded down.  Ties go to the more frequent phrase, then
    to the first in byte order.  Phrases occur at least ``min_count`` times, and pairs of
    which a longer such phrase makes up ``absorbed`` percent are left out.

    Words stand between spaces and tabs, A-Z read as a-z, and no phrase reaches over a line
    break or any of ``.,;:!?``.  Null and empty texts count nothing, repeated rows count
    each time, rows without a language form the language ``und``, and other columns are
    ignored.  No count is sampled or estimated.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).alias("text"))
    counts = checkpoint_frame(count_phrases(docs).where((F.col("n") >= min_count) | F.col("w1").isNull()))
    pairs = checkpoint_frame(_scored_pairs(counts))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    # at most one row per language and score
    reached = checkpoint_frame(pairs.groupBy("lang", "score").count()
                               .select("lang", "score", F.sum("count").over(by_score).alias("pairs")))
    frontier = 2 * top
    while True:
        levels = checkpoint_frame(reached.groupBy("lang").agg(
            F.coalesce(F.max(F.when(F.col("pairs") >= frontier, F.col("score"))), F.lit(0)).alias("level")))
        level_of = F.broadcast(levels) if levels.count() <= BROADCAST_LANGUAGES else levels
        above = pairs.join(level_of, "lang")
        flags = sum(F.when(F.col(bound) >= F.col("level"), flag).otherwise(0) for bound, flag in (
            ("front_bound", _FRONT), ("back_bound", _BACK), ("score", _SETTLE)))
        table = _flag_table(above.withColumn("flags", flags).where("flags > 0"))
        triples = checkpoint_frame(count_phrases(docs, table).where(F.col("n") >= min_count))
        longest = (triples.select("lang", F.inline(F.array(F.struct("w1", "w2", "n"), F.struct(
            F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))))
            .groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer")))
        stay = (above.where("score >= level").join(longest, ["lang", "w1", "w2"], "left")
                .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))))
        grown = _scored_triples(triples, pairs).join(level_of, "lang").where("score >= level")
        columns = ["lang", "a", "l", "r", "score"]
        found = checkpoint_frame(stay.select(F.concat_ws(" ", "w1", "w2").alias("phrase"), *columns).unionByName(
            grown.select(F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), *columns)))
        table.unpersist()
        settled = found.groupBy("lang").count().where(F.col("count") >= top)
        if levels.where("level > 0").join(settled, "lang", "left_anti").isEmpty():
            break
        frontier *= 4
    best = top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, F.col("phrase"))
    totals = counts.where("w1 is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase",
                                            "a", "l", "r", "n", "score")
