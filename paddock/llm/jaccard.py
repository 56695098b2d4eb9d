"""Jaccard join of documents on word n-grams by vertical partitioning.

The global order of all n-grams (the order of their 64-bit hashes) is cut into
fragments.  Two sets with similarity t differ in at most
``(1 - t) / (1 + t) * (|A| + |B|)`` n-grams, so with more fragments than that,
some hold the same n-grams in both sets.  Documents that share a whole fragment
are therefore the only candidates, and none is missed.  Candidates meet in
blocks, where the overlap of every pair is counted on the whole sets.

The same bound holds when the n-grams that very many documents share are left
out of all fragments.  Then a common passage does not make candidates of
documents that have nothing else in common.  Which n-grams count as common
changes the work, not the result.

With many documents, chance candidates join into groups that grow faster than the
table.  Groups larger than a block are therefore split before any text is moved: each
set has a short sketch, and sketches that differ in more bits than two linked sets can
differ in n-grams rule a pair out.

Copies are one set from the start, and within a block of sets only a spanning
forest and a number of links per set leave the task.  A large group of near
copies is dealt out as pairs of blocks, so its size bounds no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.words import WHITE_SPACE, hash_words, in_slices, mix, shingle_hashes
from paddock.sources.storage import checkpoint_frame

#: Sets, and n-grams, that one block of a group of candidates holds about.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2_000_000
#: Candidate sets that are sent to all tasks to pick out their texts (about 100
#: bytes each); for more, the texts are shuffled to them.
BROADCAST_SETS = 100_000
#: An n-gram is common when so many texts hold it among consecutive ones of so
#: many bytes; the most common ones are sent to all tasks (8 bytes each).
COMMON_TEXTS = 4
COMMON_SLICE = 8 << 20
MOST_COMMON = 1_000_000
#: Bits of a set's sketch, and sketches that one block holds about.
SKETCH_BITS = 512
SKETCH_BLOCK = 2048
#: Columns of the overlap matrix that are counted at once.
FRAGMENT_COLUMNS = 4096

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.  A text of fewer words
    has its whole sequence as its one n-gram; a text without words has none."""
    words, bounds = hash_words(texts, WHITE_SPACE)
    rolled = shingle_hashes(words, size)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= size:
            found = np.sort(rolled[start:stop - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif stop > start:
            yield shingle_hashes(words[start:stop], stop - start) ^ np.uint64(stop - start)
        else:
            yield words[:0]


def _set_key(found: np.ndarray) -> int:
    """A key of the whole set, as a signed 64-bit number."""
    return int(mix(mix(found ^ _GOLDEN).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sketch(found: np.ndarray) -> bytes:
    """A bit for each of ``SKETCH_BITS`` classes of n-grams: whether their number is
    odd.  An n-gram that only one of two sets has changes one bit."""
    places = (found % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1 != 0).tobytes()


class Levels:
    """Size classes of sets, and the number of fragments for each.

    Class j holds the sizes from ``low[j]`` to ``low[j + 1] - 1``.  A pair meets
    at the class of its larger set, so a set signs for its own class and, when a
    larger partner may lie there, for the next.
    """

    def __init__(self, percent: int):
        self.percent = percent
        low, growth = [1], max(1.25, 100 / percent)
        while low[-1] < 1 << 40:
            low.append(max(low[-1] + 1, int(np.ceil(low[-1] * growth))))
        self.low = np.array(low)
        most = 2 * (self.low[1:] - 1) * (100 - percent) // (100 + percent)
        #: so many fragments are alike at least in two sets that link
        self.alike = np.where(most > 0, 2 + np.ceil(0.15 * most).astype(np.int64), 0)
        self.fragments = np.where(most > 0, most + self.alike, 0)

    def of(self, size: int) -> list[int]:
        own = int(np.searchsorted(self.low, size, "right")) - 1
        own_and_next = [own, own + 1] if 100 * size >= self.percent * self.low[own + 1] else [own]
        return [j for j in own_and_next if self.fragments[j]]

    def signatures(self, found: np.ndarray, rare: np.ndarray) -> list[np.ndarray]:
        """A key for each fragment that holds rare n-grams of the set.

        If so many are empty that two sets might have only those alike, the set
        signs with all its n-grams as well, and if need be for empty fragments.
        """
        out = []
        for level in self.of(len(found)):
            for kind, grams in enumerate((rare, found)):
                keys, empty = self._keys(grams, level, kind)
                out.append(keys)
                if len(empty) < self.alike[level]:
                    break
            else:
                out.append(empty)
        return out

    def _keys(self, grams, level: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the fragments with n-grams, and of those without."""
        count = self.fragments[level]
        tag = np.uint64(level << 40 | kind << 39)
        place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(count)))
        held = place[starts]
        sums = np.add.reduceat(mix(grams + _GOLDEN), starts) if len(starts) else grams
        empty = np.ones(count, dtype=bool)
        empty[held.astype(np.int64)] = False
        return (mix(sums + (held + tag) * _GOLDEN),
                mix((np.flatnonzero(empty).astype(np.uint64) + tag) * _GOLDEN))


def _common(sets) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that at least ``COMMON_TEXTS`` of the sets hold, and how many do."""
    grams = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]))
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
    texts = np.diff(np.append(starts, len(grams)))
    often = texts >= COMMON_TEXTS
    return grams[starts[often]], texts[often]


def _without(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return grams
    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    return grams[common[place] != grams]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common n-grams of every pair of the given sets, counted
    on one slice of their shared n-grams after another, and summed."""
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.diff(values, prepend=values[:1]) != 0) if len(values) else values
    shared = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, dtype=bool)
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + FRAGMENT_COLUMNS]))
        held = np.zeros((len(sets), int(column[part.stop - 1]) - low + 1), dtype=np.float32)
        held[owner[part], column[part] - low] = 1
        total += held @ held.T
    return total


def _link_block(sets, blocks, copies, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Per set, a linked set of the block that stands for its part of the graph,
    and the number of documents that it links with."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    common = overlaps(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(linked, False)
    links = linked @ copies
    root = np.arange(len(sets))
    np.fill_diagonal(linked, True)
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root, links
        root = lower


def _close_sketches(bits, sizes, blocks, percent: int) -> np.ndarray:
    """Per set, the first set of its part of the graph of pairs that may link, by
    their sketches.  Of two blocks, only pairs across them count."""
    signs = bits.astype(np.float32) * 2 - 1
    one = np.flatnonzero(blocks == blocks.min())
    other = np.flatnonzero(blocks == blocks.max())
    apart = (SKETCH_BITS - signs[one] @ signs[other].T) / 2
    close = (100 + percent) * apart <= (100 - percent) * (sizes[one][:, None] + sizes[other])
    a, b = np.nonzero(close)
    a, b = one[a], other[b]
    root = np.arange(len(sizes))
    while True:
        lower = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sets of each component and pair of blocks, every set once, of batches
    sorted by these three columns."""
    held: list[pa.RecordBatch] = []
    current = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        differs = [np.diff(c, prepend=c[:1]) != 0 for c in columns]
        change = differs[0] | differs[1]
        new = change | differs[2]
        new[0] = last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, stop in zip(starts[:-1], starts[1:]):
            key = columns[0][start], columns[1][start]
            if key != current and held:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            if new[start:stop].any():
                held.append(batch.slice(start, stop - start).filter(pa.array(new[start:stop])))
    if held:
        yield pa.Table.from_batches(held)


def _block_pairs(blocks: str, block: str) -> Column:
    """The numbers of all pairs of blocks that a block is in."""
    return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1),
                       lambda other: F.least(other, block) * F.col(blocks) + F.greatest(other, block))


def split_groups(members: DataFrame, percent: int) -> DataFrame:
    """Splits groups of candidates that fill more than one block.

    ``members`` has ``component``, ``set_key``, ``n_shingles`` and ``sketch``.  Returns
    ``set_key`` and ``component`` for the sets that may still link with another.
    Sets are compared with those of their own size class and the next, as sets that
    link are of similar size.
    """
    count = members.groupBy("component").agg(F.count("*").alias("sets"))
    large = count.where(F.col("sets") > BLOCK_SETS).select("component")
    kept = members.join(large, "component", "left_anti").select("set_key", "component")
    if large.isEmpty():
        return kept
    # a little wider than sets that link can differ, so that rounding loses none
    level = F.floor(F.log("n_shingles") / float(np.log(1.01 * max(1.25, 100 / percent))))
    dealt = (members.join(large, "component")
             .select(F.explode(F.array(level, level + 1)).alias("level"), "component", "set_key",
                     "n_shingles", "sketch"))
    n_blocks = F.ceil(F.count("*") / SKETCH_BLOCK).alias("blocks")
    group = F.xxhash64("component", "level").alias("group")
    blocks = (dealt.join(dealt.groupBy("component", "level").agg(n_blocks), ["component", "level"])
              .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
              .select(group, F.explode(_block_pairs("blocks", "block")).alias("pair"), "set_key",
                      "block", "n_shingles", "sketch")
              .repartition("group", "pair").sortWithinPartitions("group", "pair", "set_key"))

    def compare(batches):
        for sets in _groups(batches):
            keys = sets.column("set_key").to_numpy()
            bits = np.frombuffer(b"".join(sets.column("sketch").to_pylist()), dtype=np.uint8)
            root = _close_sketches(np.unpackbits(bits).reshape(len(keys), SKETCH_BITS),
                                   sets.column("n_shingles").to_numpy(),
                                   sets.column("block").to_numpy(), percent)
            far = root != np.arange(len(keys))
            yield pa.record_batch({"a": pa.array(keys[far]), "b": pa.array(keys[root[far]])})

    parts = connected_components(blocks.mapInArrow(compare, "a bigint, b bigint"))
    return kept.unionByName(parts.withColumnRenamed("node", "set_key"))


def jaccard_classes(docs: DataFrame, percent: int = 80, shingle_words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of word n-grams are alike.

    Two documents link when ``100 * |A & B| >= percent * |A | B|``.  Returns, per
    row of ``docs``: the id, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id reachable by links, its own included) and ``n_links`` (other
    documents it links with directly, copies included).

    Words stand between white space, with A-Z read as a-z.  Null and empty texts
    and texts of white space have an empty set and link with nothing.  Repeated
    rows are copies.  Rows without an id link like all others; a component in which
    no row has an id has none either.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("text_key"))
    levels = Levels(percent)

    def sizes(batches):
        for batch in in_slices(batches, COMMON_SLICE):
            found = list(shingle_sets(batch.column("text"), shingle_words))
            keys = [_set_key(s) if len(s) else None for s in found]
            common, texts = _common(dict(zip(keys, found)).values())
            yield pa.record_batch({
                "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(
                    len(common), batch.column("doc_id").type)]),
                "text_key": pa.concat_arrays([batch.column("text_key"),
                                              pa.nulls(len(common), pa.int64())]),
                "n_shingles": pa.array([*map(len, found), *texts.tolist()], pa.int64()),
                "set_key": pa.array(keys + [None] * len(common), pa.int64()),
                "common": pa.concat_arrays([pa.nulls(len(found), pa.int64()),
                                            pa.array(common.view(np.int64))]),
                "sketch": pa.array([_sketch(s) if len(s) else None for s in found]
                                   + [None] * len(common), pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = checkpoint_frame(docs.mapInArrow(
        sizes, f"doc_id {id_type}, text_key bigint, n_shingles bigint, set_key bigint, "
               "common bigint, sketch binary"))
    per_doc = read.where("common is null").drop("common")
    most_common = (read.where("common is not null").groupBy("common")
                   .agg(F.sum("n_shingles").alias("texts"))
                   .orderBy(F.desc("texts"), "common").limit(MOST_COMMON).select("common"))
    common = docs.sparkSession.sparkContext.broadcast(
        np.sort(most_common.toPandas()["common"].to_numpy(dtype=np.int64).view(np.uint64)))

    def signatures(batches):
        seen = set()  # copies in one partition sign once
        for batch in in_slices(batches):
            keys, counts, signed = [], [], []
            for found in shingle_sets(batch.column("text"), shingle_words):
                if len(found) and (key := _set_key(found)) not in seen:
                    seen.add(key)
                    new = levels.signatures(found, _without(found, common.value))
                    keys.append(key)
                    counts.append(sum(map(len, new)))
                    signed += new
            if signed:
                yield pa.record_batch({
                    "set_key": pa.array(np.repeat(np.array(keys, dtype=np.int64), counts)),
                    "signature": pa.array(np.concatenate(signed).view(np.int64))})

    signed = docs.select("text").mapInArrow(signatures, "set_key bigint, signature bigint")
    first = F.min("set_key").over(Window.partitionBy("signature"))
    groups = connected_components(signed.select("set_key", first.alias("first"))
                                  .where("set_key <> first")
                                  .select(F.col("set_key").alias("a"), F.col("first").alias("b")))

    sets = (per_doc.where("set_key is not null").groupBy("set_key")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"),
                 F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"),
                 F.first("sketch").alias("sketch"))
            .select("set_key", "first.doc_id", "first.text_key", "copies", "n_shingles", "sketch"))
    members = checkpoint_frame(sets.join(groups.withColumnRenamed("node", "set_key"), "set_key"))
    members = checkpoint_frame(members.drop("component", "sketch")
                               .join(split_groups(members, percent), "set_key"))
    n_blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS),
                          F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    dealt = (members.join(members.groupBy("component").agg(n_blocks.alias("blocks")), "component")
             .select("component", F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"),
                     "set_key", "copies", "blocks",
                     F.pmod(F.xxhash64("set_key"), "blocks").alias("block")))
    if members.count() <= BROADCAST_SETS:
        dealt = F.broadcast(dealt)
    # only after the join does a set get a row for each pair of blocks
    named = (F.col("text_key") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    blocks = (docs.join(dealt, named)
              .select("component", F.explode(_block_pairs("blocks", "block")).alias("pair"), "set_key",
                      "block", "copies", "text")
              .repartition("component", "pair")
              .sortWithinPartitions("component", "pair", "set_key"))

    def link(batches):
        for group in _groups(batches):
            keys = group.column("set_key").to_numpy()
            found = list(shingle_sets(group.column("text").combine_chunks(), shingle_words))
            root, links = _link_block(found, group.column("block").to_numpy(),
                                      group.column("copies").to_numpy(), percent)
            yield pa.record_batch({"a": pa.array(keys), "b": pa.array(keys[root]),
                                   "links": pa.array(links, pa.int64())})

    linked = checkpoint_frame(blocks.mapInArrow(link, "a bigint, b bigint, links bigint"))
    classes = connected_components(linked.select("a", "b")).withColumnRenamed("node", "set_key")
    named = (sets.join(classes, "set_key").groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    links = linked.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    by_set = (sets.join(classes.join(named, "component"), "set_key", "left")
              .join(links, "set_key", "left")
              .select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    empty = F.col("set_key").isNull()
    return (per_doc.where(~empty).join(by_set, "set_key")
            .select("doc_id", "n_shingles", "component_id", "n_links")
            .unionByName(per_doc.where(empty).select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                F.lit(0).cast("bigint").alias("n_links"))))
