"""Overtakes and titles against their reference SQL and on hand-written rows; driver
and car effects against a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from paddock import jobs
from paddock.plans import contests

from conftest import assert_matches_sql, duck


@pytest.mark.parametrize("name", ["overtakes_per_driver", "title_deciders"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contest_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, path), path, getattr(contests, name.upper() + "_SQL"))


def test_overtakes_in_the_pits_depend_on_the_one_overtaken(spark):
    times = {7: [100, 100, 130, 90], 8: [110, 80, 100, 100], 9: [120, 110, 95]}
    laps = spark.createDataFrame(
        [(1, d, lap, ms) for d, all_ms in times.items() for lap, ms in enumerate(all_ms, 1)] * 2,
        "raceId int, driverId int, lap int, milliseconds bigint")
    stops = spark.createDataFrame([(1, 7, 3), (1, 8, 2), (1, 7, None)], "raceId int, driverId int, lap int")
    out = sorted(map(tuple, contests.overtakes_per_driver(laps, stops).collect()))
    # Lap 2: 8 passes 7 on track.  Lap 3: 9 passes 7, who stops.
    assert out == [(1, 7, 0, 0, 1, 1), (1, 8, 1, 0, 0, 0), (1, 9, 0, 1, 0, 0)]


def test_titles_decided_early_late_never_and_alone(spark):
    results = [(1, 1, 7, 25.0), (1, 1, 7, 25.0), (2, 1, 8, 0.0), (3, 2, 7, 25.0), (4, 3, 8, 25.0),
               (5, 4, 7, 10.0), (6, 4, 8, 10.0), (7, 5, 9, 3.0), (8, 6, 9, 3.0), (9, 99, 8, 90.0)]
    schema = "resultId int, raceId int, driverId int, points double"
    races = spark.createDataFrame(
        [(1, "2001-01-01", 2001), (2, "2001-02-01", 2001), (3, "2001-03-01", 2001),
         (4, "2002-01-01", 2002), (5, "2003-01-01", 2003), (6, "2003-02-01", 2003)],
        "raceId int, date string, year int")
    out = contests.title_deciders(spark.createDataFrame(results, schema),
                                  spark.createDataFrame([], schema), races)
    assert sorted(map(tuple, out.collect())) == [
        (2001, 2, 7, 50.0, 1), (2002, None, None, None, None), (2003, 5, 9, 3.0, 1)]


SCORES_SQL = """
WITH calendar AS (
  SELECT raceId, year FROM races
  QUALIFY ROW_NUMBER() OVER (PARTITION BY raceId ORDER BY date DESC, year DESC) = 1
), once AS (
  SELECT r.*, c.year FROM results r JOIN calendar c USING (raceId)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
)
SELECT a.driverId, a.constructorId, a.year,
       AVG(CASE WHEN b.positionOrder > a.positionOrder THEN 1.0
                WHEN b.positionOrder = a.positionOrder THEN 0.5 ELSE 0.0 END) AS score
FROM once a JOIN once b ON a.raceId = b.raceId AND a.resultId <> b.resultId
GROUP BY a.resultId, a.driverId, a.constructorId, a.year
"""


def test_effects_equal_the_direct_solution(spark, sf01):
    rows = duck(sf01).execute(SCORES_SQL).fetchall()
    drivers = {d: i for i, d in enumerate(sorted({r[0] for r in rows}))}
    cars = {c: i + len(drivers) for i, c in enumerate(sorted({r[1:3] for r in rows}))}
    design = np.zeros((len(rows), len(drivers) + len(cars)))
    at = np.arange(len(rows))
    car_of = np.array([cars[r[1:3]] for r in rows])
    driver_of = np.array([drivers[r[0]] for r in rows])
    design[at, driver_of] = design[at, car_of] = 1
    score = np.array([float(r[3]) for r in rows])
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (score - 0.5))
    got = {r.driverId: r for r in jobs.driver_and_car_effects(spark, sf01).collect()}
    assert got.keys() == drivers.keys()
    for driver, i in drivers.items():
        mine = driver_of == i
        assert got[driver].results == mine.sum()
        assert got[driver].mean_score == pytest.approx(score[mine].mean(), abs=1e-9)
        assert got[driver].driver_effect == pytest.approx(effects[i], abs=1e-5)
        assert got[driver].car_effect == pytest.approx(effects[car_of[mine]].mean(), abs=1e-5)


def test_effects_of_no_results(spark):
    results = spark.createDataFrame([(1, 1, 1, 1, 1)], "resultId int, raceId int, driverId int, "
                                                       "constructorId int, positionOrder int")
    races = spark.createDataFrame([(1, "2001-01-01", 2001)], "raceId int, date string, year int")
    drivers = spark.createDataFrame([(1, "A")], "driverId int, surname string")
    assert contests.driver_and_car_effects(results, races, drivers).collect() == []


def test_overtakes_spread_many_laps_over_more_tasks(spark, monkeypatch):
    """What one task holds must not grow with the table."""
    monkeypatch.setattr("paddock.operators.grouped.TASK_ROWS", 50)
    laps = spark.range(2500).selectExpr("id div 5 AS raceId", "id % 5 AS driverId", "1L AS lap",
                                        "1000L + id AS milliseconds")
    stops = laps.limit(0)
    assert contests.overtakes_per_driver(laps, stops).rdd.getNumPartitions() == 50
