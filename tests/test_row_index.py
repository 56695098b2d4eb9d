"""Loads that compare an extract with an index of the stored rows."""

from __future__ import annotations

import uuid

from paddock.plans.entities import SILVER, entity
from paddock.plans.warehouse import Warehouse

from conftest import multiset


def _warehouse(spark, root, buckets=4):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, str(root), f"silver_{tag}", f"gold_{tag}", row_buckets=buckets)


def _index(wh, name="status"):
    return wh._row_index(SILVER, entity(name), wh.stored_load_ids(SILVER, name))


LOADS = [[(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "a")],
         [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "a")],
         [(1, "z"), (2, "b"), (2, "b"), (2, "b"), (4, "d"), (None, None), (None, None)]]


def test_loads_with_an_index_store_the_same_rows(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    added = [wh.load_silver("status", spark.createDataFrame(rows, "statusId bigint, status string"))[1]
             for rows in LOADS]
    assert added == [5, 0, 5]
    expected = [(1, "a"), (1, "z"), *[(2, "b")] * 3, (3, None), (None, "a"), (4, "d"), *[(None, None)] * 2]
    assert multiset(wh.read(SILVER, "status").collect()) == multiset(expected)

    # loads made without the index, and one whose writer stopped before it was recorded
    plain = Warehouse(spark, str(tmp_path), wh.dbs["silver"], wh.dbs["gold"])
    plain.load_silver("status", spark.createDataFrame([(5, "e")], "statusId bigint, status string"))
    spark.sql(f"INSERT INTO {wh.table(SILVER, 'status')} PARTITION (_load_id = 5) VALUES (6, 'f')")
    again = spark.createDataFrame([(5, "e"), (6, "f"), (6, "f"), (7, "g")], "statusId bigint, status string")
    assert wh.load_silver("status", again)[1] == 2
    assert wh.load_silver("status", again)[1] == 0


def test_stored_rows_are_not_shuffled(spark, tmp_path, sf001):
    wh = _warehouse(spark, tmp_path, buckets=3)
    results = spark.read.parquet(f"{sf001}/results.parquet")
    wh.load_silver("results", results.where("raceId % 2 = 0"))
    wh.load_silver("results", results.where("raceId % 3 = 0"))
    cleaned = spark.read.parquet(wh.snapshot_path(SILVER, "results"))
    surplus = _index(wh, "results").surplus(cleaned)
    plan = surplus._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "Bucketed: true" in line]
    assert scans
    for i in scans:
        # every operator above the scan, up to the join, works where the bucket lies
        above = lines[max(j for j in range(i) if "SortMergeJoin" in lines[j] or "FileScan" in lines[j]) + 1:i]
        assert not any("Exchange" in line for line in above)
    wh.load_silver("results", results)
    assert wh.read(SILVER, "results").count() == results.count()
