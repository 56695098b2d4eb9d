"""Analytical queries against their reference SQL and on hand-written rows
for ties and for the standings and results definitions of wins and times."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import analytics

from conftest import assert_matches_sql

WITH_SQL = [
    "driver_most_races", "driver_most_wins", "driver_most_race_wins", "constructor_most_wins",
    "constructor_most_race_wins", "most_raced_circuit", "top_circuit_extreme_time",
    "top_circuit_fastest_time", "driver_race_counts", "circuit_race_counts",
    "top_drivers_by_race_wins", "race_winners", "fastest_lap_per_race",
    "fastest_pit_stop_per_race", "best_lap_by_driver_at_circuit", "pole_positions",
    "constructor_race_counts", "pit_stop_summary_per_race", "season_champions",
    "places_gained", "driver_career_summary", "fastest_lap_by_season",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sf01,
                       getattr(analytics, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["driver_most_races", "top_circuit_extreme_time",
                                  "race_winners", "best_lap_by_driver_at_circuit",
                                  "season_champions", "driver_career_summary"])
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd,
                       getattr(analytics, name.upper() + "_SQL"))


def _drivers(spark, ids):
    return spark.createDataFrame([(i, f"F{i}", f"S{i}") for i in ids],
                                 "driverId int, forename string, surname string")


def test_ties_go_to_the_smallest_key(spark):
    standings = spark.createDataFrame([(7,), (7,), (3,), (3,), (None,), (None,), (None,)],
                                      "driverId int")
    out = analytics.driver_most_races(_drivers(spark, [3, 7]), standings).collect()
    assert [tuple(r) for r in out] == [("F3", "S3", 2)]


def test_winner_without_a_name_gives_no_row(spark):
    standings = spark.createDataFrame([(7,), (7,), (3,)], "driverId int")
    assert analytics.driver_most_races(_drivers(spark, [3]), standings).count() == 0


def test_wins_equal_to_one_versus_distinct_race_wins(spark):
    # Running season totals: A holds wins = 1 four times, B wins three races.
    standings = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (1, 2, 0), (2, 2, 1), (3, 2, 2), (4, 2, 3)],
        "raceId int, driverId int, wins int")
    results = spark.createDataFrame([(2, 2, 1), (3, 2, 1), (4, 2, 1), (1, 1, 1), (1, 1, 1)],
                                    "raceId int, driverId int, position int")
    drivers = _drivers(spark, [1, 2])
    assert analytics.driver_most_wins(drivers, standings).first()[2] == 4
    assert analytics.driver_most_wins(drivers, standings).first()[0] == "F1"
    best = analytics.driver_most_race_wins(drivers, results).first()
    assert (best.forename, best.race_wins) == ("F2", 3)


def test_extreme_time_default_and_fastest_option(spark):
    races = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "raceId int, circuitId int")
    results = spark.createDataFrame([(1, 1, 5000), (2, 2, 7000), (2, 3, 0), (2, 4, None)],
                                    "raceId int, driverId int, milliseconds bigint")
    drivers = _drivers(spark, [1, 2, 3, 4])
    slow = analytics.top_circuit_extreme_time(races, results, drivers).first()
    fast = analytics.top_circuit_fastest_time(races, results, drivers).first()
    assert (slow.raceId, slow.DriverId, slow.min_milliseconds) == (2, 2, 7000)
    assert (fast.raceId, fast.DriverId, fast.min_milliseconds) == (1, 1, 5000)


def test_lap_quantiles_within_rank_error(spark, sf01):
    import duckdb
    got = {r.circuitId: r for r in jobs.lap_time_quantiles_per_circuit(spark, sf01).collect()}
    con = duckdb.connect()
    laps = con.execute(
        f"SELECT rc.circuitId, l.milliseconds FROM '{sf01}/lap_times.parquet' l JOIN "
        f"(SELECT DISTINCT raceId, circuitId FROM '{sf01}/races.parquet') rc USING (raceId) "
        f"WHERE rc.circuitId IS NOT NULL AND l.milliseconds IS NOT NULL").fetchall()
    by_circuit: dict = {}
    for c, ms in laps:
        by_circuit.setdefault(c, []).append(ms)
    assert set(got) == set(by_circuit)
    for c, values in by_circuit.items():
        values.sort()
        n = len(values)
        assert got[c].laps == n
        for q, v in ((0.5, got[c].p50_ms), (0.9, got[c].p90_ms)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_season_champion_ties_and_last_round(spark):
    races = spark.createDataFrame([(10, 2020, 1), (11, 2020, 2), (12, 2021, 1)],
                                  "raceId int, year int, round int")
    standings = spark.createDataFrame(
        [(10, 1, 50.0, 2), (11, 1, 60.0, 2), (11, 2, 60.0, 3), (12, 3, 9.0, 0)],
        "raceId int, driverId int, points double, wins int")
    out = {r.year: (r.raceId, r.driverId, r.points, r.wins) for r in
           analytics.season_champions(standings, races, _drivers(spark, [1, 2, 3])).collect()}
    assert out == {2020: (11, 1, 60.0, 2), 2021: (12, 3, 9.0, 0)}
