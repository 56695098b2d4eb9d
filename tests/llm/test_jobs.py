"""What the entry points return, over the small and the odd tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paddock.llm import jobs
from paddock.llm.pii import KINDS, base_spans


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_personal_data_columns(spark, folder):
    texts = _texts(spark, folder)
    rows = jobs.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = base_spans(texts[row.doc_id])
        digest = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
        assert [row[f"n_{name}"] for name in KINDS[:4]] == [
            sum(kind == k for _, kind, _ in base) for k in range(4)]
        assert set(filter(None, digest.split(","))) <= set(row.spans.split(","))


def test_quality_columns(spark, folder):
    texts = _texts(spark, folder)
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        assert row.n_words == len([w for w in texts[row.doc_id].split(" ") if w.strip()]) or "\n" in texts[row.doc_id]
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_every_document_has_one_row(spark, folder):
    ids = sorted(_texts(spark, folder))
    for job in (jobs.toxicity_scores, jobs.token_counts, jobs.benchmark_passages,
                jobs.near_duplicate_classes, jobs.documents_without_repeated_lines):
        assert sorted(r.doc_id for r in job(spark, folder).select("doc_id").collect()) == ids
    assert {r.doc_id for r in jobs.mixed_sources(spark, folder).collect()} == set(ids)


def test_conversations_and_pages(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet").where("role <> 'system'")
    sides = turns.select("conv_id", F.col("role").alias("perspective")).distinct()
    found = jobs.dialogues_by_perspective(spark, folder)
    assert found.select("conv_id", "perspective").distinct().exceptAll(sides).isEmpty()
    assert all(r.n_chars == len(r.text) for r in jobs.page_texts(spark, folder).collect())
