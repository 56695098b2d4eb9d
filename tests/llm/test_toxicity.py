"""Toxicity scores: accuracy on texts that the model has not seen."""

from __future__ import annotations

import random

import pytest

from paddock.llm.toxicity import fit_toxicity, score_toxicity


def test_accuracy_on_held_out_texts(spark):
    rng = random.Random(5)
    common = [f"word{i}" for i in range(300)]
    bad = ["vile", "rotten"]  # invented stand-ins for toxic words
    rows = []
    for i in range(1200):
        text, toxic = rng.choices(common, k=rng.choice([8, 60, 400])), i % 4 == 0
        for _ in range(3 if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(bad) + rng.choice(["", "ly", "ness", "."]))
        rows.append((i, " ".join(text), int(toxic), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long, score string")
    model = fit_toxicity(docs.select("doc_id", "text"),
                         docs.where("doc_id < 900").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows if i >= 900]
    assert sum(held) / len(held) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "bad bad"), (3, "x " * 100_000),
                                  (3, "fine"), (4, "bad")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (4, None), (None, 1), (77, 1)],
                                   "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(rows) == 6
    assert rows[0].score == rows[1].score
    unlearned = fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, unlearned).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), unlearned).collect() == []
    with pytest.raises(Exception, match="nothing"):
        score_toxicity(docs, unlearned, text_col="nothing")
