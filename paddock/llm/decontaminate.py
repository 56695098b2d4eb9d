"""Benchmark passages in documents, found through a positional inverted index.

The index stores a posting (term, text, position) for every place of a document
that could take part in a match: words of the benchmark's vocabulary that stand
among enough others of it.  The rarest terms of each benchmark phrase are looked
up first; each of their postings, less the term's offset in the item, proposes a
place for the whole item.  Where two of them agree, the other terms' postings are
intersected at their own offsets.

Tasks know the vocabulary by a bitmap of the terms' low bits, whose size is bounded
however large the benchmark grows, so the documents are indexed in one scan.  A word
that only looks known costs a posting, but matches nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import NOT_ALPHANUMERIC, hash_words, in_slices
from paddock.sources.storage import checkpoint_frame

#: The largest bitmap of a vocabulary has two to this power of bits (8 MB), and there
#: is one for each length of phrases.
MOST_BITS = 26


def _item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, item_key, terms) of every item with words.  Items of the same
    words share a key."""
    items = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))

    def read(batches):
        for batch in in_slices(batches):
            words, bounds = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
            yield pa.record_batch({
                "item_id": batch.column("item_id"),
                "terms": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                  pa.array(words.view(np.int64)))})

    kind = items.schema["item_id"].dataType.simpleString()
    return (items.mapInArrow(read, f"item_id {kind}, terms array<bigint>").where("size(terms) > 0")
            .select("item_id", F.xxhash64("terms").alias("item_key"), "terms"))


def _vocabularies(item_words: DataFrame, window: int) -> list[tuple[int, np.ndarray]]:
    """Per phrase length, a bitmap of the low bits of its terms, 64 to a number.  It has
    at least 32 bits a term, up to the largest size."""
    terms = item_words.select(F.least(F.size("terms"), F.lit(window)).alias("length"),
                              F.explode("terms").alias("term"))
    count = terms.agg(F.approx_count_distinct("term")).first()[0]
    bits = min(MOST_BITS, max(6, (32 * count).bit_length()))
    place = F.col("term").bitwiseAND(F.lit((1 << bits) - 1))
    held = (terms.groupBy("length", F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).toArrow())
    lengths, at, values = (held.column(i).to_numpy() for i in range(3))
    out = []
    for length in np.unique(lengths).tolist():
        bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
        bitmap[at[lengths == length]] = values[lengths == length].view(np.uint64)
        out.append((length, bitmap))
    return out


def _useful(words, bounds, length: int, gaps: int, bitmap) -> np.ndarray:
    """Marks the vocabulary's words that stand within ``length`` consecutive
    words of a text of which at most ``gaps`` are foreign."""
    place = words & np.uint64(64 * len(bitmap) - 1)
    known = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    counts = np.concatenate([[0], np.cumsum(known)])
    last_start = np.repeat(bounds[1:], np.diff(bounds)) - length
    at = np.arange(len(words))
    full = at[(counts[np.minimum(at + length, len(words))] - counts[at] >= length - gaps)
              & (at <= last_start)]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    cover[full] += 1
    np.subtract.at(cover, full + length, 1)
    return known & (np.cumsum(cover[:-1]) > 0)


def index_documents(docs: DataFrame, vocabularies, gaps: int) -> DataFrame:
    """(doc_id, text_key, n_words, positions, terms): a document's postings."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def postings(batches):
        for batch in in_slices(batches):
            words, bounds = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
            kept = np.zeros(len(words), dtype=bool)
            for length, bitmap in shared.value:
                allowed = gaps if length > 2 * gaps else 0
                kept |= _useful(words, bounds, length, allowed, bitmap)
            places = np.flatnonzero(kept)
            starts = np.searchsorted(places, bounds)
            first = np.repeat(bounds[:-1], np.diff(starts))
            lists = pa.array(starts, pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "positions": pa.ListArray.from_arrays(lists, pa.array(places - first, pa.int64())),
                "terms": pa.ListArray.from_arrays(lists, pa.array(words[places].view(np.int64)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return checkpoint_frame(docs.mapInArrow(
        postings, f"doc_id {kind}, text_key bigint, n_words bigint, "
                  "positions array<bigint>, terms array<bigint>"))


def _anchors(item_terms: DataFrame, postings: DataFrame, window: int, gaps: int) -> DataFrame:
    """(item_key, needed, offset, term): the rarest terms of every phrase of the
    items, two more than may be missing, so that a match has ``needed`` of them
    (two, or one if the item is a single word)."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    ranked = (item_terms.join(frequency, "term", "left").groupBy("item_key")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("t")))
    by_rarity = F.transform("t", lambda x: F.struct(x["n"].alias("n"), x["offset"].alias("offset"),
                                                    x["term"].alias("term")))
    length = F.least(F.size("t"), F.lit(window))
    phrases = F.transform(F.sequence(F.lit(1), F.size("t") - length + 1), lambda i: F.slice(
        F.array_sort(F.slice("by_rarity", i, length)), 1, gaps + 2))
    return (ranked.withColumn("by_rarity", by_rarity)
            .select("item_key", F.least(F.size("t"), F.lit(2)).alias("needed"),
                    F.inline(F.array_distinct(F.flatten(phrases))))
            .select("item_key", "needed", "offset", "term"))


def _match(index: DataFrame, item_words: DataFrame, window: int, gaps: int) -> DataFrame:
    """(text_key, item_key, hits, near) of the texts that hold phrases of the items."""
    postings = (index.where("size(terms) > 0").dropDuplicates(["text_key"])
                .select("text_key", F.inline(F.arrays_zip("positions", "terms")))
                .select("text_key", F.col("positions").alias("position"), F.col("terms").alias("term")))
    items = item_words.dropDuplicates(["item_key"])
    item_terms = items.select("item_key", F.posexplode("terms").alias("offset", "term"))
    places = (postings.join(_anchors(item_terms, postings, window, gaps), "term")
              .groupBy("text_key", "item_key", "needed",
                       (F.col("position") - F.col("offset")).alias("place"))
              .agg(F.count("*").alias("n")).where("n >= needed")
              .select("text_key", "item_key", "place"))
    found = (places.join(item_terms, "item_key")
             .withColumn("position", F.col("place") + F.col("offset"))
             .join(postings, ["text_key", "position", "term"])
             .groupBy("text_key", "item_key", "place")
             .agg(F.sort_array(F.collect_list("offset")).alias("o"))
             .join(items.select("item_key", F.least(F.size("terms"), F.lit(window)).alias("length")),
                   "item_key"))

    def starts(missing):
        needed = F.col("length") - missing
        return F.when(F.size("o") >= needed, F.filter(
            F.sequence(F.lit(1), F.size("o") - needed + 1),
            lambda i: F.element_at("o", i + needed - 1) - F.element_at("o", i) < F.col("length")))

    hits = F.flatten(F.transform(starts(F.lit(0)), lambda i: F.sequence(
        F.col("place") + F.element_at("o", i), F.col("place") + F.element_at("o", i)
        + F.col("length") - 1)))
    allowed = F.when(F.col("length") > 2 * gaps, gaps).otherwise(0)
    return (found.select("text_key", "item_key", F.array_distinct(hits).alias("hits"),
                         (F.size(starts(allowed)) > 0).alias("near"))
            .where("near"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, gaps: int = 1,
                  doc_id: str = "doc_id", doc_text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Finds passages of the items in the documents.

    A phrase is ``window`` consecutive words of an item, or a whole shorter item.
    Returns one row per row of ``docs``: doc_id, ``n_words``, ``hits`` (sorted
    positions of the words inside an exact phrase, from 0), ``items`` (sorted ids,
    as strings, of items with an exact phrase) and ``near_items`` (the same for
    phrases of which up to ``gaps`` words are missing or replaced, exact ones
    included; phrases of ``2 * gaps`` words or fewer must be exact).

    Words are runs of ASCII letters, digits and all other non-ASCII characters,
    with A-Z read as a-z.  Null and empty texts have no words; items without
    words match nothing; repeated items count once per id, and items without an
    id mark words but appear in no list.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"),
                       F.xxhash64(F.col(doc_text)).alias("text_key"))
    item_words = checkpoint_frame(_item_words(items, item_id, item_text))
    index = index_documents(docs, _vocabularies(item_words, window), gaps)
    matches = checkpoint_frame(_match(index, item_words, window, gaps))
    names = (matches.join(item_words.select("item_key", F.col("item_id").cast("string").alias("name")),
                          "item_key")
             .groupBy("text_key").agg(
                 F.array_sort(F.collect_set(F.when(F.size("hits") > 0, F.col("name")))).alias("items"),
                 F.array_sort(F.collect_set("name")).alias("near_items")))
    hits = (matches.groupBy("text_key")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits")))
    none = F.array().cast("array<string>")
    return (index.select("doc_id", "text_key", "n_words")
            .join(hits.join(names, "text_key"), "text_key", "left")
            .select("doc_id", "n_words",
                    F.coalesce("hits", F.array().cast("array<bigint>")).alias("hits"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items")))
