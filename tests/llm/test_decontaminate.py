"""Benchmark passages in documents against a search in Python."""

from __future__ import annotations

import random
import re

from paddock.llm import decontaminate
from paddock.llm.decontaminate import find_passages


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hits, names = _words(text), set(), set()
        for name, item in items:
            terms = _words(item)
            size = min(window, len(terms))
            phrases = {tuple(terms[i:i + size]) for i in range(len(terms) - size + 1)} if terms else ()
            for i in range(len(words) - size + 1) if terms else ():
                if tuple(words[i:i + size]) in phrases:
                    hits.update(range(i, i + size))
                    names.add(name)
        out.append((doc_id, len(words), sorted(hits), sorted(str(n) for n in names if n is not None)))
    return sorted(out, key=repr)


def made_up_case(seed):
    """Invented words from a small vocabulary, with pieces of items in documents."""
    rng = random.Random(seed)
    words = ["The", "of", "and", "Über", "x9", *(f"w{i}" for i in range(40))]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 9, 10, 25, 60])))) for i in range(25)]
    items += [(3, items[4][1]), (None, items[5][1]), (90, None), (91, "--"), (92, items[0][1].upper())]
    docs = [(0, None), (1, ""), (2, "?!")]
    for i in range(3, 120):
        text = rng.choices(words, k=rng.choice([3, 30, 200]))
        for _ in range(rng.choice([0, 1, 3])):
            piece = rng.choice(items[:25])[1].split()
            start = rng.randrange(len(piece))
            at = rng.randrange(len(text))
            text[at:at] = piece[start:start + rng.choice([5, 10, 14, 60])]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs + docs[10:14], items


def _check(spark, docs, items):
    got = find_passages(spark.createDataFrame([(i, t, "clash") for i, t in docs],
                                              "doc_id long, text string, term string"),
                        spark.createDataFrame(items, "item_id long, text string"))
    rows = got.collect()
    assert sorted([(r.doc_id, r.n_words, r.hits, r["items"]) for r in rows],
                  key=repr) == brute_force(docs, items, 10)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_exact_passages(spark):
    _check(spark, *made_up_case(1))


def test_vocabulary_larger_than_its_bitmap(spark, monkeypatch):
    """Most words then look like the benchmark's, and match nothing all the same."""
    monkeypatch.setattr(decontaminate, "MOST_BITS", 6)
    _check(spark, *made_up_case(2))


def test_near_passage_and_empty_tables(spark):
    item = " ".join(f"t{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "a b " + item.replace("t5", "other") + " c"),
                                  (2, item.replace("t5", "u").replace("t7", "v"))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    rows = {r.doc_id: (r["items"], r.near_items) for r in find_passages(docs, items).collect()}
    assert rows == {1: ([], ["q"]), 2: ([], [])}
    assert find_passages(docs.limit(0), items).collect() == []
    assert [r.hits for r in find_passages(docs, items.limit(0)).collect()] == [[], []]
