"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from paddock.llm.jaccard import _sketch, jaccard_classes, shingle_sets, split_groups


def _sets(texts, size):
    folded = {i: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
              for i, t in texts}
    return {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
            for i, w in folded.items()}


def brute_force(texts, percent, size):
    sets = _sets(texts, size)
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return sorted((i, len(sets[i]), find(i), links[i]) for i in sets)


def made_up_texts(seed: int, groups: int, copies: int):
    """Invented words; every group holds changed versions of one text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([1, 2, 5, 12, 30, 80, 300]))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text[rng.choice([0, 0, 1]):]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
def test_classes_equal_those_of_all_pairs(spark, percent, size):
    texts = made_up_texts(size, 60, 8)
    got = jaccard_classes(spark.createDataFrame(texts, "doc_id long, text string"), percent, size)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, percent, size)


def test_common_passages(spark, monkeypatch):
    """Texts that consist of common n-grams for the most part are compared too."""
    monkeypatch.setattr("paddock.llm.jaccard.COMMON_TEXTS", 2)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [(i, f"{passage} {t}" if i % 3 else t) for i, t in made_up_texts(7, 40, 6)]
    got = jaccard_classes(spark.createDataFrame(texts, "doc_id long, text string"), 80, 5)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 80, 5)


def test_large_group_is_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.jaccard.BLOCK_SETS", 10)
    texts = made_up_texts(11, 2, 90)
    got = jaccard_classes(spark.createDataFrame(texts, "doc_id long, text string"), 80, 3)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 80, 3)


def test_chance_candidates_are_split(spark, monkeypatch):
    """Made-up texts in a chain of groups: neighbours share words, only a few pairs are alike."""
    monkeypatch.setattr("paddock.llm.jaccard.BLOCK_SETS", 10)
    monkeypatch.setattr("paddock.llm.jaccard.SKETCH_BLOCK", 8)
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=40)) for _ in range(60)]
    texts += [f"{t} more" for t in texts[:4]]
    found = list(shingle_sets(pa.array(texts), 3))
    members = spark.createDataFrame(
        [(1, i, len(s), _sketch(s)) for i, s in enumerate(found)] + [(99, 99, 5, bytes(64)), (99, 100, 5, bytes(64))],
        "component long, set_key long, n_shingles long, sketch binary")
    assert sorted(map(tuple, split_groups(members, 80).collect())) == sorted(
        [(i, i % 60) for i in [0, 1, 2, 3, 60, 61, 62, 63]] + [(99, 99), (100, 99)])


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "A b"), (5, "a B"), (6, "a b c"), (7, "a b c"),
             (None, "a b c"), (8, "lone"), (7, "a b c"), (9, "x " * 70_000)]
    docs = spark.createDataFrame([(i, t, "clash", 5) for i, t in texts],
                                 "doc_id long, text string, component_id string, n_links long")
    got = sorted(map(tuple, jaccard_classes(docs, 90, 3).collect()), key=repr)
    assert got == sorted([(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 1, 4, 1), (5, 1, 4, 1),
                          (6, 1, 6, 3), (7, 1, 6, 3), (None, 1, 6, 3), (8, 1, 8, 0), (7, 1, 6, 3),
                          (9, 1, 9, 0)], key=repr)
    assert jaccard_classes(docs.limit(0)).collect() == []


def test_rows_without_an_id_link_others(spark):
    """The middle text is close to both ends, which are not close to each other."""
    words = [f"w{i}" for i in range(40)]
    texts = [(5, " ".join(words[:36])), (None, " ".join(words[2:38])), (3, " ".join(words[4:])),
             (None, " ".join(words[2:38])), (None, "alone here"), (None, None)]
    got = jaccard_classes(spark.createDataFrame(texts, "doc_id long, text string"), 85, 3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(5, 34, 3, 2), (None, 34, 3, 3), (3, 34, 3, 2), (None, 34, 3, 3), (None, 1, None, 0),
         (None, 0, None, 0)], key=repr)


def test_more_sets_than_may_be_broadcast(spark, monkeypatch):
    """They are joined by a shuffle, with the same result."""
    monkeypatch.setattr("paddock.llm.jaccard.BLOCK_SETS", 10)
    monkeypatch.setattr("paddock.llm.jaccard.BROADCAST_SETS", 5)
    texts = made_up_texts(3, 2, 40)
    got = jaccard_classes(spark.createDataFrame(texts, "doc_id long, text string"), 80, 3)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 80, 3)
