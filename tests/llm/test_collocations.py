"""Ranked phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from paddock.llm import collocations
from paddock.llm.collocations import top_collocations


def brute_force(rows, top, min_count, absorbed):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {part for p, b in often.items() if len(p) == 3 for part in (p[:2], p[1:])
                  if 100 * b >= absorbed * f[part]}
        ranked = []
        for p, a in often.items():
            if p not in hidden:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(rng, count):
    words = ["New", "york", "CITY", "the", "of", "a\x00b", "é", "\x1c", "x", "hall"]
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t ", ". ", "\n", "?"])
                       for _ in range(rng.randrange(60)))
        yield rng.choice(["en", "en", "de", None, "und"]), text.replace("the", "the new york", 1)


def test_parts_cut_no_piece(monkeypatch):
    texts = pa.array([text for _, text in made_up_rows(random.Random(2), 50)])

    def joined():
        found = []
        for numbers, distinct, is_mark in collocations._parts(texts):
            found += ["." if is_mark[i] else distinct[int(i)].as_py() for i in numbers] + ["."]
        return re.sub(r"( \.)+", " .", " ".join(found))

    whole = joined()
    monkeypatch.setattr(collocations, "PART", 40)
    assert len(list(collocations._parts(texts))) > 20 and joined() == whole


@pytest.mark.parametrize("top, min_count, absorbed", [(5, 2, 50), (40, 3, 30), (2000, 10, 50)])
def test_ranking(spark, top, min_count, absorbed):
    rows = [*made_up_rows(random.Random(top), 250), ("en", None), ("fr", ""), (None, "one"), ("en", " . "), ("en", "\n")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    found = top_collocations(docs, top, min_count, absorbed)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, top, min_count, absorbed)


def test_level_sinks_until_enough_phrases_stay(spark, monkeypatch):
    # the best pairs all vanish in phrases that score half as high
    rows = [("en", f"a{i} b{i} c{i} . a{i} b{i}") for i in range(200) for _ in range(2)]
    rows += [("en", f"k{i} m{i} . k{i} . m{i + 1} ") for i in range(30) for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    levels, flag_table = [], collocations._flag_table
    monkeypatch.setattr(collocations, "_flag_table", lambda pairs: levels.append(1) or flag_table(pairs))
    found = sorted(map(tuple, top_collocations(docs, 60, 2).collect()))
    assert len(levels) > 1 and found == brute_force(rows, 60, 2, 50) and len(found) == 60


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = docs.select("lang", "text").collect()
        assert sorted(map(tuple, top_collocations(docs).collect())) == brute_force(rows, 2000, 10, 50)
    assert top_collocations(docs.limit(0)).collect() == []
