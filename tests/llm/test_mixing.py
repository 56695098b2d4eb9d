"""Mixed sources: weights, budgets and whole results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm import mixing
from paddock.llm.mixing import mix_sources, mixing_exponent


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 7 + 1), source, "clash")
            for source, n in (("a", 3000), ("b", 400), ("c", 50), (None, 9))
            for i in range(n)]
    return spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)],
                                 "doc_id long, text string, source string, mix_pass string")


def _tokens(rows):
    found = Counter()
    for r in rows:
        found[r.source] += max(1, len((r.text or "").split()))
    return found


def test_every_document_is_used_and_repeats_are_bounded(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 100)
    rows = mix_sources(docs, max_repeats=3.0).collect()
    uses = defaultdict(list)
    for r in rows:
        uses[r.doc_id].append(r.mix_pass)
    assert len(uses) == docs.count()
    assert all(sorted(p) == list(range(len(p))) for p in uses.values())
    own, mixed = _tokens(docs.collect()), _tokens(rows)
    passes = {s: mixed[s] / own[s] for s in own}
    assert passes["a"] == 1 and passes[None] == pytest.approx(3, abs=0.2)
    assert 1 < passes["b"] < passes["c"] < 3
    # the smallest source sets the exponent; the others follow from it
    a = 1 - math.log(3) / math.log(own["a"] / own[None])
    assert passes["b"] == pytest.approx((own["b"] / own["a"]) ** (a - 1), rel=0.02)


def test_budget_and_entropy(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 100)
    rows = mix_sources(docs, None, entropy=1.0, budget_tokens=5000).collect()
    mixed = _tokens(rows)
    total = sum(mixed.values())
    assert total == pytest.approx(5000, abs=4 * 7)
    assert -sum(n / total * math.log(n / total) for n in mixed.values()) == pytest.approx(1.0, abs=0.02)
    first_half = _tokens([r for r in rows if r.mix_position < 0.5])
    assert first_half["a"] / sum(first_half.values()) == pytest.approx(mixed["a"] / total, abs=0.05)


def test_exponent_limits(spark):
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double")
    assert mixing_exponent(shares, max_repeats=1.0) == 0.0
    assert mixing_exponent(shares, entropy=0.1) == 1.0


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "x", "a"), (3, "y " * 90_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, max_repeats=1.0).select("doc_id", "text", "source").collect()
    assert Counter(map(tuple, got)) == Counter(rows)
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs.where(F.lit(False)), budget_tokens=5).columns[-1] == "mix_position"
