"""Dense ids and running offsets against a brute-force numbering."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import ordering
from paddock.operators.ordering import dense_ids, expand_counted, with_running_offset
from paddock.sources.storage import shared_root


def _brute(df, cols):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return df.withColumn("id", F.row_number().over(w) - 1)


def test_dense_ids_equal_row_number(spark, sf001):
    laps = spark.read.parquet(f"{sf001}/lap_times.parquet")
    cols = laps.columns
    ours = dense_ids(laps, cols, "id").select("id", *cols)
    ref = _brute(laps, cols).select("id", *cols)
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_dense_ids_do_not_depend_on_partitioning(spark, sf001):
    laps = spark.read.parquet(f"{sf001}/lap_times.parquet")
    cols = laps.columns
    a = dense_ids(laps.repartition(7), cols, "id", num_partitions=3)
    b = dense_ids(laps.coalesce(1), cols, "id", num_partitions=11)
    assert a.exceptAll(b).count() == 0
    ids = [r[0] for r in a.select("id").orderBy("id").collect()]
    assert ids == list(range(laps.count()))


def test_identical_rows_take_consecutive_ids_with_nulls_first(spark):
    rows = [(2, "b")] * 3 + [(1, None), (1, "a"), (None, "z")] + [(1, "a")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = [tuple(r) for r in dense_ids(df, ["k", "v"], "id", start=10).orderBy("id").collect()]
    assert got == [(10, None, "z"), (11, 1, None), (12, 1, "a"), (13, 1, "a"),
                   (14, 2, "b"), (15, 2, "b"), (16, 2, "b")]


def test_hot_row_is_expanded_in_chunks(spark):
    counted = spark.createDataFrame([("hot", 2500, 0), ("cold", 3, 2500)],
                                    "v string, m bigint, s bigint")
    out = expand_counted(counted, "m", "s", "id", chunk=100)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(2503))
    assert out.where("v = 'hot'").agg(F.min("id"), F.max("id")).first() == (0, 2499)


def test_running_offset_is_exclusive_prefix_sum(spark):
    df = spark.createDataFrame([(i, i % 4 + 1) for i in range(50)], "k int, w int")
    rows = with_running_offset(df, ["k"], "w", "off", num_partitions=6).orderBy("k").collect()
    running = 0
    for r in rows:
        assert r.off == running
        running += r.w


def test_many_repeated_rows_spread_over_tasks(spark):
    # 40 distinct rows with 50 copies each, all adjacent in the ordering.
    counted = spark.createDataFrame([(i, 50, i * 50) for i in range(40)], "v int, m bigint, s bigint")
    out = expand_counted(counted.coalesce(1), "m", "s", "id", chunk=20)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(2000))
    per_task = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 2000


def test_numbering_stores_little(spark):
    """The rows are stored once on the way, in about the space that their table takes."""
    root = Path(shared_root(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    rows = spark.range(100_000).selectExpr("id", "id % 7 AS a", "id % 11 AS b", "id % 13 AS c")
    before = stored()
    assert dense_ids(rows, rows.columns, "n").count() == 100_000
    assert stored() - before < 40 * 100_000


def test_numbering_shuffles_the_rows_once(spark, monkeypatch):
    stage, shuffles = ordering.stage_frame, []

    def staged(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return stage(df)

    monkeypatch.setattr(ordering, "stage_frame", staged)
    rows = spark.range(100).selectExpr("id % 7 AS a", "id % 3 AS b")
    assert sorted(r.n for r in dense_ids(rows, ["a", "b"], "n").collect()) == list(range(100))
    assert shuffles == [1]


def test_copies_of_a_row_are_numbered_by_several_tasks(spark, monkeypatch):
    stage, tasks = ordering.stage_frame, []

    def staged(df):
        tasks.extend(df.groupBy(F.spark_partition_id()).count().collect())
        return stage(df)

    monkeypatch.setattr(ordering, "stage_frame", staged)
    rows = spark.range(0, 4000, 1, 8).selectExpr("'same' AS a")
    ids = sorted(r.n for r in dense_ids(rows, ["a"], "n", num_partitions=4).collect())
    assert ids == list(range(4000))
    assert len(tasks) > 1
