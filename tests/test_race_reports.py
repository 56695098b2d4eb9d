"""Race reports against their reference SQL and on hand-written rows with copies,
ties and missing partners; version history of a dimension."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import analytics, race_reports, versions
from paddock.sources.files import read_csv_exact

from conftest import assert_matches_sql


@pytest.mark.parametrize("name", ["race_lap_chart", "stint_pace", "teammate_head_to_head",
                                  "standings_reconciliation", "constructor_season_champions"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, path), path,
                       getattr(race_reports, name.upper() + "_SQL"))


LAPS = "raceId bigint, driverId bigint, lap int, milliseconds bigint"


def test_lap_chart_orders_by_summed_times(spark):
    laps = spark.createDataFrame(
        [(1, 7, 1, 100), (1, 8, 1, 90), (1, 8, 2, 3_000_000_000), (1, 7, 2, 95), (1, 7, 2, 95),
         (1, 9, 1, 90)], LAPS)
    out = {(r.lap, r.driverId): tuple(r)[3:] for r in race_reports.race_lap_chart(laps).collect()}
    assert out == {(1, 8): (90, 1, 0, None), (1, 9): (90, 2, 0, 0), (1, 7): (100, 3, 10, 10),
                   (2, 7): (195, 1, 0, None),
                   (2, 8): (3_000_000_090, 2, 2_999_999_895, 2_999_999_895)}


def test_stints_end_with_the_lap_of_a_stop(spark):
    laps = spark.createDataFrame([(1, 7, lap, ms) for lap, ms in
                                  [(1, 100), (2, 110), (2, 110), (3, 90), (4, 94), (6, 80)]], LAPS)
    stops = spark.createDataFrame([(1, 7, 1, 2), (1, 7, 2, 2), (1, 7, 3, 4), (1, 7, 4, 5), (2, 7, 1, 1)],
                                  "raceId bigint, driverId bigint, stop int, lap int")
    out = sorted(tuple(r)[2:] for r in race_reports.stint_pace(laps, stops).collect())
    assert out == [(1, 1, 2, 2, 100, 105.0, 10.0), (2, 3, 4, 2, 90, 92.0, 4.0),
                   (4, 6, 6, 1, 80, 80.0, None)]


def test_teammates_take_part_once_per_race(spark):
    schema = "raceId int, constructorId int, driverId int, {} int"
    results = spark.createDataFrame([(1, 5, 1, 3), (1, 5, 1, 9), (1, 5, 2, 4), (2, 5, 1, 6), (2, 6, 2, 1)],
                                    schema.format("positionOrder"))
    qualifying = spark.createDataFrame([(3, 5, 1, 2), (3, 5, 2, 2), (3, 5, 3, 1)],
                                       schema.format("position"))
    drivers = spark.createDataFrame([(1, "One"), (2, "Two")], "driverId int, surname string")
    out = sorted(tuple(r) for r in
                 race_reports.teammate_head_to_head(results, qualifying, drivers).collect())
    assert out == [(5, 1, 2, "One", "Two", 1, 1, 0, 1, 0, 0), (5, 1, 3, "One", None, 0, 0, 0, 1, 0, 1),
                   (5, 2, 3, "Two", None, 0, 0, 0, 1, 0, 1)]


def test_results_mart_keeps_results_without_partners(spark, tmp_path):
    # Made-up extracts with quotes, a line break and outer spaces.
    header = ("resultId,raceId,driverId,constructorId,number,grid,position,positionText,"
              "positionOrder,points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,"
              "fastestLapSpeed,statusId\n")
    (tmp_path / "results.csv").write_text(
        header + "1,1,1,1,,2,\\N,R,9,0.0,5,,,,,,,97\n" * 2 + "2,9,1,1,,2,3,3,3,4.5,5,,,,,,,1\n")
    (tmp_path / "races.csv").write_text(
        'raceId,year,round,circuitId,name,date\n1,2020,1,4,"A ""B""\nC",2020-13-01\n')
    (tmp_path / "circuits.csv").write_text('circuitId,name,country\n4," Ring, old ",""\n')
    (tmp_path / "drivers.csv").write_text("driverId,forename,surname\n1,F,S\n")
    (tmp_path / "constructors.csv").write_text("constructorId,name\n1,T\n")
    (tmp_path / "status.csv").write_text("statusId,status\n1,Finished\n")
    assert read_csv_exact(spark, str(tmp_path / "circuits.csv")).first() == ("4", " Ring, old ", None)
    for _ in range(2):
        out = jobs.race_results_mart(spark, str(tmp_path), str(tmp_path / "mart"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 1, 2020, 1, 'A "B"\nC', None, " Ring, old ", None, 1, "F", "S", "T", 2, 0, 0.0, 5, None),
        (2, 9, None, None, None, None, None, None, 1, "F", "S", "T", 2, 3, 4.5, 5, "Finished")]


def test_versions_return_to_an_earlier_state_and_reruns_add_none(spark, tmp_path):
    path, schema = str(tmp_path / "log"), "id int, code string"
    for load, rows in enumerate([[(1, "a"), (2, None)], [(1, "b"), (2, None)], [(1, "b")], [(1, "a")]], 1):
        for _ in range(2):
            versions.record_versions(spark.createDataFrame(rows, schema), path, "id", load)
    log = versions.read_log(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted((tuple(r) for r in versions.version_history(log, "id").collect()), key=repr) == [
        (1, "a", 1, 1, 1, False), (1, "a", 3, 4, None, True), (1, "b", 2, 2, 3, False),
        (2, None, 1, 1, None, True)]


def test_stop_without_a_lap_starts_no_stint(spark):
    laps = spark.createDataFrame([(1, 7, lap, 90_000 + lap) for lap in range(1, 5)],
                                 "raceId int, driverId int, lap int, milliseconds bigint")
    stops = spark.createDataFrame([(1, 7, None), (1, 7, 2)], "raceId int, driverId int, lap int")
    found = race_reports.stint_pace(laps, stops).select("stint", "first_lap", "last_lap").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (2, 3, 4)]


def test_running_season_has_a_leader(spark):
    races = spark.createDataFrame([(1, 2023, 1), (2, 2023, 2)], "raceId int, year int, round int")
    standings = spark.createDataFrame([(1, 7, 25.0, 1), (1, 8, 18.0, 0)], "raceId int, driverId int, points double, wins int")
    drivers = spark.createDataFrame([(7, "A", "B")], "driverId int, forename string, surname string")
    assert [tuple(r) for r in analytics.season_champions(standings, races, drivers).collect()] == [
        (2023, 1, 7, "A", "B", 25.0, 1)]


def many_short_races(spark):
    return spark.range(2500).selectExpr("id div 5 AS raceId", "id % 5 AS driverId", "1L AS lap",
                                        "1000L + id AS milliseconds")


def test_lap_chart_spreads_many_laps_over_more_tasks(spark, monkeypatch):
    """What one task holds must not grow with the table."""
    monkeypatch.setattr("paddock.operators.grouped.TASK_ROWS", 50)
    assert race_reports.race_lap_chart(many_short_races(spark)).rdd.getNumPartitions() == 50


def test_stints_spread_many_laps_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("paddock.operators.grouped.TASK_ROWS", 50)
    laps = many_short_races(spark)
    assert race_reports.stint_pace(laps, laps.limit(0)).rdd.getNumPartitions() == 50
