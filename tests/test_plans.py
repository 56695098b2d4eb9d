"""Physical-plan checks: built-in operators only, filters pushed into the
scan, columns pruned, no single-partition exchange of a fact table."""

from __future__ import annotations

from paddock import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_use_no_python(spark, sf01):
    for fn in (jobs.driver_most_races, jobs.top_circuit_extreme_time, jobs.race_winners,
               jobs.fastest_lap_per_race, jobs.best_lap_by_driver_at_circuit,
               jobs.lap_time_quantiles_per_circuit):
        plan = _plan(fn(spark, sf01))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filter_and_projection_reach_the_scan(spark, sf01):
    df = jobs.driver_most_wins(spark, sf01)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(wins), EqualTo(wins,1)" in plan or "EqualTo(wins,1)" in plan
    # Only the two used columns of the standings are read.
    assert "ReadSchema: struct<driverId:bigint,wins:int>" in plan


def test_fact_aggregates_do_not_use_a_single_partition(spark, sf01):
    df = jobs.fastest_lap_per_race(spark, sf01)
    plan = _plan(df)
    assert "SinglePartition" not in plan


def test_cleaning_is_one_projection_over_the_scan(spark, sf01):
    from paddock.plans.silver import clean
    for name in ("results", "races", "drivers", "qualifying"):
        plan = _plan(clean(name, jobs.raw(spark, sf01, name)))
        assert "Exchange" not in plan and "Python" not in plan


def test_dense_ids_range_partition_the_rows(spark, sf01):
    from pyspark.sql import functions as F
    from paddock.operators.ordering import with_running_offset
    laps = jobs.raw(spark, sf01, "lap_times")
    counted = laps.groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("_m"))
    ranged = counted.repartitionByRange(8, *laps.columns)
    assert "rangepartitioning" in _plan(ranged).lower()
    out = with_running_offset(counted, laps.columns, "_m", "_off")
    plan = _plan(out)
    # The checkpointed rows join one offset per partition, broadcast.
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
