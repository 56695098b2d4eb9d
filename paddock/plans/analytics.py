"""Analytical queries over the racing warehouse.

Every query is a function of DataFrames (the gold tables, or raw extracts
where stated), built only from built-in operators.  Top-1 questions pick the
winner with a per-partition top-k before any name join; the one-row winner is
the only broadcast side, a size known before the query runs.  Per-key
aggregates run partially on the map side, so a hot key (one driver in a tenth
of all laps, one circuit hosting a sixth of all races) is combined where it is
read instead of landing whole in one task.

Each query has a reference SQL text (``*_SQL``) stating the same result over
the raw extracts, for checking against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.relational import top_k_by_aggregate


# ------------------------------------------------------------ top-1 questions
def _top_one(counts: DataFrame, measure: str, key: str) -> DataFrame:
    return top_k_by_aggregate(counts, measure, [key], 1)


def driver_most_races(drivers: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """The driver with the most standings entries (races driven): forename,
    surname and the count.  Ties go to the smallest driverId; the winner is
    chosen before the name join, so a winner without a drivers row gives no
    row."""
    counts = (driver_standings.where(F.col("driverId").isNotNull())
              .groupBy("driverId").agg(F.count("driverId").alias("driveId_max_count")))
    top = _top_one(counts, "driveId_max_count", "driverId")
    return (drivers.join(F.broadcast(top), "driverId")
            .select("forename", "surname", "driveId_max_count"))


def driver_most_wins(drivers: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """The driver with the most standings entries whose running ``wins``
    value is exactly 1: the standings definition of a win used by this
    report.  :func:`driver_most_race_wins` counts victories instead."""
    counts = (driver_standings.where((F.col("wins") == 1) & F.col("driverId").isNotNull())
              .groupBy("driverId").agg(F.count("driverId").alias("driveId_win_count")))
    top = _top_one(counts, "driveId_win_count", "driverId")
    return (drivers.join(F.broadcast(top), "driverId")
            .select("forename", "surname", "driveId_win_count"))


def race_wins(results: DataFrame, key: str) -> DataFrame:
    """Distinct races won per ``key`` (driverId or constructorId): races
    where a results row for that key has cleaned position 1."""
    return (results.where((F.col("position") == 1) & F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct("raceId").alias("race_wins")))


def driver_most_race_wins(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """The driver who won the most distinct races, counted from results."""
    top = _top_one(race_wins(results, "driverId"), "race_wins", "driverId")
    return drivers.join(F.broadcast(top), "driverId").select("forename", "surname", "race_wins")


def constructor_most_wins(constructors: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """The team with the most standings entries whose ``wins`` is exactly 1."""
    counts = (constructor_standings
              .where((F.col("wins") == 1) & F.col("constructorId").isNotNull())
              .groupBy("constructorId")
              .agg(F.count("constructorId").alias("constructorId_win_count")))
    top = _top_one(counts, "constructorId_win_count", "constructorId")
    return (constructors.join(F.broadcast(top), "constructorId")
            .select("name", "constructorId_win_count"))


def constructor_most_race_wins(constructors: DataFrame, results: DataFrame) -> DataFrame:
    """The team that won the most distinct races, counted from results."""
    top = _top_one(race_wins(results, "constructorId"), "race_wins", "constructorId")
    return constructors.join(F.broadcast(top), "constructorId").select("name", "race_wins")


def _top_circuit(races: DataFrame) -> DataFrame:
    counts = (races.where(F.col("circuitId").isNotNull())
              .groupBy("circuitId").agg(F.count("circuitId").alias("circuitId_plays_count")))
    return _top_one(counts, "circuitId_plays_count", "circuitId")


def most_raced_circuit(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """The circuit with the most races rows (repeats count), with its name."""
    top = _top_circuit(races)
    return (circuits.join(F.broadcast(top), "circuitId")
            .select("circuitId", "name", "circuitId_plays_count"))


def _per_race_driver_minimum(races: DataFrame, results: DataFrame, positive_only: bool) -> DataFrame:
    top = _top_circuit(races).select("circuitId")
    top_races = (races.join(F.broadcast(top), "circuitId").select("raceId")
                 .where(F.col("raceId").isNotNull()).distinct())
    rows = results.join(top_races, "raceId", "left_semi")
    if positive_only:
        rows = rows.where(F.col("milliseconds") > 0)
    return rows.groupBy("raceId", "driverId").agg(F.min("milliseconds").alias("min_milliseconds"))


def top_circuit_extreme_time(races: DataFrame, results: DataFrame, drivers: DataFrame,
                             fastest: bool = False) -> DataFrame:
    """At the most raced circuit, the (race, driver) pair picked by its
    per-race minimum result time.

    By default the pair with the **largest** minimum, the report's
    established definition (pairs with no time come last).  With ``fastest`` the pair
    with the smallest positive time.  Ties go to the smallest raceId, then
    driverId.
    """
    mins = _per_race_driver_minimum(races, results, positive_only=fastest)
    m = F.col("min_milliseconds")
    order = [m.asc_nulls_last() if fastest else m.desc_nulls_last(),
             F.col("raceId").asc_nulls_last(), F.col("driverId").asc_nulls_last()]
    top = mins.orderBy(*order).limit(1)
    return (drivers.join(F.broadcast(top), "driverId")
            .select("raceId", F.col("driverId").alias("DriverId"), "forename", "surname",
                    "min_milliseconds"))


def top_circuit_fastest_time(races: DataFrame, results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Option of :func:`top_circuit_extreme_time`: the fastest positive time."""
    return top_circuit_extreme_time(races, results, drivers, fastest=True)


# ------------------------------------------------------------------- reports
def driver_race_counts(drivers: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Standings entries (races driven) of every driver, with names (NULL
    when the driver has no drivers row)."""
    counts = (driver_standings.where(F.col("driverId").isNotNull())
              .groupBy("driverId").agg(F.count(F.lit(1)).alias("starts")))
    names = drivers.select("driverId", "forename", "surname")
    return counts.join(names, "driverId", "left").select("driverId", "forename", "surname", "starts")


def circuit_race_counts(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races hosted by every circuit, as race rows and as distinct races."""
    counts = (races.where(F.col("circuitId").isNotNull()).groupBy("circuitId")
              .agg(F.count(F.lit(1)).alias("race_rows"),
                   F.count_distinct("raceId").alias("distinct_races")))
    return (counts.join(circuits.select("circuitId", "name"), "circuitId", "left")
            .select("circuitId", "name", "race_rows", "distinct_races"))


def constructor_race_counts(constructors: DataFrame, results: DataFrame) -> DataFrame:
    """Result entries and distinct races of every constructor, with its name
    (NULL when the constructor has no constructors row)."""
    counts = (results.where(F.col("constructorId").isNotNull()).groupBy("constructorId")
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.count_distinct("raceId").alias("distinct_races")))
    return (counts.join(constructors.select("constructorId", "name"), "constructorId", "left")
            .select("constructorId", "name", "entries", "distinct_races"))


def pit_stop_summary_per_race(pit_stops: DataFrame) -> DataFrame:
    """Per race with pit stops: stops, distinct drivers stopping, and the
    quickest, slowest and mean stop in milliseconds.  Repeated rows count once."""
    once = pit_stops.where(F.col("raceId").isNotNull()).select(
        "raceId", "driverId", "stop", "milliseconds").distinct()
    return (once.groupBy("raceId")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.count_distinct("driverId").alias("drivers"),
                 F.min("milliseconds").alias("min_milliseconds"),
                 F.max("milliseconds").alias("max_milliseconds"),
                 F.avg("milliseconds").alias("mean_milliseconds")))


def season_champions(driver_standings: DataFrame, races: DataFrame,
                     drivers: DataFrame) -> DataFrame:
    """Per season, the standings leader so far: the highest season points total
    in the standings of the year's last race that has any (largest round, then
    largest raceId), ties by smallest driverId, with the name.

    Plain aggregates only: the last race per year and the leader per year are
    ``max`` of structs, so no season is ever sorted as a whole.
    """
    known = driver_standings.where(F.col("driverId").isNotNull() & F.col("points").isNotNull())
    last = (races.where(F.col("year").isNotNull()).join(known, "raceId", "left_semi")
            .groupBy("year").agg(F.max(F.struct("round", "raceId")).alias("_last"))
            .select("year", F.col("_last.raceId").alias("raceId")))
    rows = known.join(last, "raceId")
    best = F.max(F.struct(F.col("points"), (-F.col("driverId")).alias("_neg"),
                          F.col("wins"), F.col("raceId")))
    leaders = rows.groupBy("year").agg(best.alias("_b")).select(
        "year", F.col("_b.raceId").alias("raceId"), (-F.col("_b._neg")).alias("driverId"),
        F.col("_b.points").alias("points"), F.col("_b.wins").alias("wins"))
    names = drivers.select("driverId", "forename", "surname")
    return (leaders.join(names, "driverId", "left")
            .select("year", "raceId", "driverId", "forename", "surname", "points", "wins"))


def places_gained(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver, places gained from the starting grid to the classified
    finish over results where both are known (grid > 0 and cleaned position
    > 0): the number of such results, total and mean gain, with the name.
    Repeated copies of a result (same resultId) count once."""
    known = results.dropDuplicates(["resultId"]).where((F.col("grid") > 0) & (F.col("position") > 0) &
                          F.col("driverId").isNotNull())
    gain = (F.col("grid") - F.col("position")).cast("bigint")
    per_driver = known.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("results"), F.sum(gain).alias("total_gain"),
        F.avg(gain).alias("mean_gain"))
    names = drivers.select("driverId", "forename", "surname")
    return (per_driver.join(names, "driverId", "left")
            .select("driverId", "forename", "surname", "results", "total_gain", "mean_gain"))


def driver_career_summary(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver: races entered, distinct races won (cleaned position 1),
    podiums (distinct races with cleaned position 1 to 3) and total points,
    with the name.  Repeated copies of a result (same resultId) count once."""
    once = results.dropDuplicates(["resultId"]).where(F.col("driverId").isNotNull())
    best = F.min(F.when(F.col("position") >= 1, F.col("position"))).alias("_best")
    per_race = once.groupBy("driverId", "raceId").agg(best, F.sum("points").alias("_points"))
    known = F.col("raceId").isNotNull()
    per_driver = per_race.groupBy("driverId").agg(
        F.count("raceId").alias("races"),
        F.count_if(known & (F.col("_best") == 1)).alias("wins"),
        F.count_if(known & (F.col("_best") <= 3)).alias("podiums"),
        F.sum("_points").alias("points"))
    names = drivers.select("driverId", "forename", "surname")
    return (per_driver.join(names, "driverId", "left")
            .select("driverId", "forename", "surname", "races", "wins", "podiums", "points"))


def top_drivers_by_race_wins(drivers: DataFrame, results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most distinct race wins, ranked 1..k (ties
    by smallest driverId), with names."""
    top = top_k_by_aggregate(race_wins(results, "driverId"), "race_wins", ["driverId"], k)
    # At most k rows: the ranking window runs on a bounded input.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("race_wins").desc(), F.col("driverId").asc())).cast("int"))
    names = drivers.select("driverId", "forename", "surname")
    return (ranked.join(names, "driverId", "left")
            .select("rank", "driverId", "forename", "surname", "race_wins"))


def _fastest_per_race(df: DataFrame, who: str, detail: str) -> DataFrame:
    """Per raceId, the row with the smallest milliseconds, ties by ``who``
    then ``detail``: one ``min`` of a struct, combined where the rows are read
    (Spark sorts each partition by race for it)."""
    best = F.min(F.struct(F.col("milliseconds"), F.col(who), F.col(detail))).alias("_b")
    return (df.where(F.col("raceId").isNotNull() & F.col("milliseconds").isNotNull())
            .groupBy("raceId").agg(best)
            .select("raceId", F.col(f"_b.{who}").alias(who), F.col(f"_b.{detail}").alias(detail),
                    F.col("_b.milliseconds").alias("milliseconds")))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """For every race with timed laps, the fastest lap and its driver (ties:
    smallest driverId, then lap)."""
    return _fastest_per_race(lap_times, "driverId", "lap")


def fastest_pit_stop_per_race(pit_stops: DataFrame) -> DataFrame:
    """For every race with pit stops, the quickest stop and its driver (ties:
    smallest driverId, then stop)."""
    return _fastest_per_race(pit_stops, "driverId", "stop")


def fastest_lap_by_season(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per year, the fastest timed lap of the season with its race, driver and
    lap number (ties: smallest raceId, then driverId, then lap).  A race's
    year comes from the distinct (raceId, year) pairs of races.  Only the fastest
    lap of each race is joined with them."""
    years = races.select("raceId", "year").where(F.col("year").isNotNull()).distinct()
    laps = fastest_lap_per_race(lap_times).join(years, "raceId")
    best = F.min(F.struct("milliseconds", "raceId", "driverId", "lap")).alias("_b")
    return laps.groupBy("year").agg(best).select(
        "year", F.col("_b.raceId").alias("raceId"), F.col("_b.driverId").alias("driverId"),
        F.col("_b.lap").alias("lap"), F.col("_b.milliseconds").alias("milliseconds"))


def race_circuits(races: DataFrame) -> DataFrame:
    """Distinct (raceId, circuitId) pairs of races."""
    return races.select("raceId", "circuitId").distinct()


def best_lap_by_driver_at_circuit(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's best lap at each circuit over all races held there, and
    the number of those races the driver has laps in.  Laps are reduced to one
    row per race and driver before they are joined with the circuits."""
    per_race = (lap_times.where(F.col("driverId").isNotNull()).groupBy("raceId", "driverId")
                .agg(F.min("milliseconds").alias("_best")))
    held = race_circuits(races).where(F.col("circuitId").isNotNull())
    return (per_race.join(held, "raceId").groupBy("circuitId", "driverId")
            .agg(F.min("_best").alias("best_milliseconds"),
                 F.count("raceId").alias("races_driven"))
            .where(F.col("best_milliseconds").isNotNull()))


def lap_time_quantiles_per_circuit(lap_times: DataFrame, races: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` is a mergeable sketch, so the hot circuit is
    summarised on every mapper; the rank error is at most ``1/accuracy`` of
    the circuit's laps.
    """
    laps = (lap_times.join(race_circuits(races), "raceId")
            .where(F.col("circuitId").isNotNull() & F.col("milliseconds").isNotNull()))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.groupBy("circuitId")
            .agg(F.count("milliseconds").alias("laps"), q.alias("_q"))
            .select("circuitId", "laps", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_ms")))


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each race's winner (cleaned position 1) with the race year and the
    driver's name."""
    winners = (results.where(F.col("position") == 1).select("raceId", "driverId").distinct())
    years = races.groupBy("raceId").agg(F.min("year").alias("year"))
    names = drivers.select("driverId", "forename", "surname")
    return (winners.join(years, "raceId", "left").join(names, "driverId", "left")
            .select("raceId", "year", "driverId", "forename", "surname"))


def pole_positions(qualifying: DataFrame) -> DataFrame:
    """The pole sitter (qualifying position 1) of every qualified race."""
    return (qualifying.where(F.col("position") == 1)
            .select("raceId", "driverId", "constructorId").distinct())


# ------------------------------------------------------------ reference SQL
# Each text states its query's result over the raw extracts (ids BIGINT,
# markers as text), registered as views under their table names.

_CLEAN_POSITION = r"CASE WHEN position = '\N' THEN 0 ELSE TRY_CAST(position AS INTEGER) END"
_CLEAN_MS = r"CASE WHEN milliseconds = '\N' THEN 0 ELSE TRY_CAST(milliseconds AS BIGINT) END"

DRIVER_MOST_RACES_SQL = """
WITH c AS (
  SELECT CAST(driverId AS INTEGER) AS driverId, COUNT(driverId) AS n
  FROM driver_standings WHERE driverId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, driverId LIMIT 1)
SELECT d.forename, d.surname, top.n AS driveId_max_count
FROM drivers d JOIN top ON CAST(d.driverId AS INTEGER) = top.driverId
"""

DRIVER_MOST_WINS_SQL = """
WITH c AS (
  SELECT CAST(driverId AS INTEGER) AS driverId, COUNT(driverId) AS n
  FROM driver_standings WHERE wins = 1 AND driverId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, driverId LIMIT 1)
SELECT d.forename, d.surname, top.n AS driveId_win_count
FROM drivers d JOIN top ON CAST(d.driverId AS INTEGER) = top.driverId
"""

DRIVER_MOST_RACE_WINS_SQL = f"""
WITH c AS (
  SELECT CAST(driverId AS INTEGER) AS driverId, COUNT(DISTINCT raceId) AS n
  FROM results WHERE {_CLEAN_POSITION} = 1 AND driverId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, driverId LIMIT 1)
SELECT d.forename, d.surname, top.n AS race_wins
FROM drivers d JOIN top ON CAST(d.driverId AS INTEGER) = top.driverId
"""

CONSTRUCTOR_MOST_WINS_SQL = """
WITH c AS (
  SELECT CAST(constructorId AS INTEGER) AS constructorId, COUNT(constructorId) AS n
  FROM constructor_standings WHERE wins = 1 AND constructorId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, constructorId LIMIT 1)
SELECT k.name, top.n AS constructorId_win_count
FROM constructors k JOIN top ON CAST(k.constructorId AS INTEGER) = top.constructorId
"""

CONSTRUCTOR_MOST_RACE_WINS_SQL = f"""
WITH c AS (
  SELECT CAST(constructorId AS INTEGER) AS constructorId, COUNT(DISTINCT raceId) AS n
  FROM results WHERE {_CLEAN_POSITION} = 1 AND constructorId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, constructorId LIMIT 1)
SELECT k.name, top.n AS race_wins
FROM constructors k JOIN top ON CAST(k.constructorId AS INTEGER) = top.constructorId
"""

MOST_RACED_CIRCUIT_SQL = """
WITH c AS (
  SELECT CAST(circuitId AS INTEGER) AS circuitId, COUNT(circuitId) AS n
  FROM races WHERE circuitId IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c ORDER BY n DESC, circuitId LIMIT 1)
SELECT top.circuitId, k.name, top.n AS circuitId_plays_count
FROM circuits k JOIN top ON CAST(k.circuitId AS INTEGER) = top.circuitId
"""

_TOP_CIRCUIT_PAIRS = f"""
WITH c AS (
  SELECT CAST(circuitId AS INTEGER) AS circuitId, COUNT(circuitId) AS n
  FROM races WHERE circuitId IS NOT NULL GROUP BY 1
), top AS (SELECT circuitId FROM c ORDER BY n DESC, circuitId LIMIT 1),
top_races AS (
  SELECT DISTINCT CAST(raceId AS INTEGER) AS raceId FROM races
  WHERE CAST(circuitId AS INTEGER) = (SELECT circuitId FROM top) AND raceId IS NOT NULL
), cleaned AS (
  SELECT CAST(raceId AS INTEGER) AS raceId, CAST(driverId AS INTEGER) AS driverId,
         {_CLEAN_MS} AS ms
  FROM results
)
"""

TOP_CIRCUIT_EXTREME_TIME_SQL = _TOP_CIRCUIT_PAIRS + """
, pairs AS (
  SELECT raceId, driverId, MIN(ms) AS min_milliseconds FROM cleaned
  WHERE raceId IN (SELECT raceId FROM top_races) GROUP BY 1, 2
), pick AS (
  SELECT * FROM pairs ORDER BY min_milliseconds DESC NULLS LAST, raceId, driverId LIMIT 1
)
SELECT pick.raceId, pick.driverId AS DriverId, d.forename, d.surname, pick.min_milliseconds
FROM drivers d JOIN pick ON CAST(d.driverId AS INTEGER) = pick.driverId
"""

TOP_CIRCUIT_FASTEST_TIME_SQL = _TOP_CIRCUIT_PAIRS + """
, pairs AS (
  SELECT raceId, driverId, MIN(ms) AS min_milliseconds FROM cleaned
  WHERE raceId IN (SELECT raceId FROM top_races) AND ms > 0 GROUP BY 1, 2
), pick AS (
  SELECT * FROM pairs ORDER BY min_milliseconds, raceId, driverId LIMIT 1
)
SELECT pick.raceId, pick.driverId AS DriverId, d.forename, d.surname, pick.min_milliseconds
FROM drivers d JOIN pick ON CAST(d.driverId AS INTEGER) = pick.driverId
"""

DRIVER_RACE_COUNTS_SQL = """
SELECT c.driverId, d.forename, d.surname, c.starts
FROM (SELECT CAST(driverId AS INTEGER) AS driverId, COUNT(*) AS starts
      FROM driver_standings WHERE driverId IS NOT NULL GROUP BY 1) c
LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = c.driverId
"""

CIRCUIT_RACE_COUNTS_SQL = """
SELECT c.circuitId, k.name, c.race_rows, c.distinct_races
FROM (SELECT CAST(circuitId AS INTEGER) AS circuitId, COUNT(*) AS race_rows,
             COUNT(DISTINCT raceId) AS distinct_races
      FROM races WHERE circuitId IS NOT NULL GROUP BY 1) c
LEFT JOIN circuits k ON CAST(k.circuitId AS INTEGER) = c.circuitId
"""

CONSTRUCTOR_RACE_COUNTS_SQL = """
SELECT c.constructorId, k.name, c.entries, c.distinct_races
FROM (SELECT CAST(constructorId AS INTEGER) AS constructorId, COUNT(*) AS entries,
             COUNT(DISTINCT raceId) AS distinct_races
      FROM results WHERE constructorId IS NOT NULL GROUP BY 1) c
LEFT JOIN constructors k ON CAST(k.constructorId AS INTEGER) = c.constructorId
"""

PIT_STOP_SUMMARY_PER_RACE_SQL = """
SELECT raceId, COUNT(*) AS stops, COUNT(DISTINCT driverId) AS drivers,
       MIN(milliseconds) AS min_milliseconds, MAX(milliseconds) AS max_milliseconds,
       AVG(milliseconds) AS mean_milliseconds
FROM (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops)
WHERE raceId IS NOT NULL GROUP BY raceId
"""

SEASON_CHAMPIONS_SQL = """
WITH last AS (
  SELECT CAST(year AS INTEGER) AS year,
         CAST(arg_max(raceId, (round, raceId)) AS INTEGER) AS raceId
  FROM races
  WHERE year IS NOT NULL AND raceId IN (
    SELECT raceId FROM driver_standings WHERE driverId IS NOT NULL AND points IS NOT NULL)
  GROUP BY 1
), rows AS (
  SELECT l.year, l.raceId, CAST(s.driverId AS INTEGER) AS driverId, s.points,
         CAST(s.wins AS INTEGER) AS wins
  FROM driver_standings s JOIN last l ON CAST(s.raceId AS INTEGER) = l.raceId
  WHERE s.driverId IS NOT NULL AND s.points IS NOT NULL
), leader AS (
  SELECT year, arg_max(raceId, (points, -driverId, wins, raceId)) AS raceId,
         arg_max(driverId, (points, -driverId, wins, raceId)) AS driverId,
         MAX(points) AS points,
         arg_max(wins, (points, -driverId, wins, raceId)) AS wins
  FROM rows GROUP BY year
)
SELECT l.year, l.raceId, l.driverId, d.forename, d.surname, l.points, l.wins
FROM leader l LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = l.driverId
"""

PLACES_GAINED_SQL = f"""
WITH k AS (
  SELECT DISTINCT ON (resultId) CAST(driverId AS INTEGER) AS driverId,
         CAST(grid AS BIGINT) - {_CLEAN_POSITION} AS gain
  FROM results
  WHERE grid > 0 AND {_CLEAN_POSITION} > 0 AND driverId IS NOT NULL
)
SELECT k.driverId, d.forename, d.surname, COUNT(*) AS results,
       CAST(SUM(k.gain) AS BIGINT) AS total_gain, AVG(k.gain) AS mean_gain
FROM k LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = k.driverId
GROUP BY k.driverId, d.forename, d.surname
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (resultId) CAST(raceId AS INTEGER) AS raceId,
         CAST(driverId AS INTEGER) AS driverId, {_CLEAN_POSITION} AS position, points
  FROM results WHERE driverId IS NOT NULL
), per AS (
  SELECT driverId, COUNT(DISTINCT raceId) AS races,
         COUNT(DISTINCT CASE WHEN position = 1 THEN raceId END) AS wins,
         COUNT(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN raceId END) AS podiums,
         SUM(points) AS points
  FROM once GROUP BY driverId
)
SELECT per.driverId, d.forename, d.surname, per.races, per.wins, per.podiums, per.points
FROM per LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = per.driverId
"""

TOP_DRIVERS_BY_RACE_WINS_SQL = f"""
WITH c AS (
  SELECT CAST(driverId AS INTEGER) AS driverId, COUNT(DISTINCT raceId) AS race_wins
  FROM results WHERE {_CLEAN_POSITION} = 1 AND driverId IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY race_wins DESC, driverId) AS INTEGER) AS rank, *
  FROM c
)
SELECT r.rank, r.driverId, d.forename, d.surname, r.race_wins
FROM ranked r LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = r.driverId
WHERE r.rank <= 10
"""

FASTEST_LAP_PER_RACE_SQL = """
SELECT raceId, arg_min(driverId, (milliseconds, driverId, lap)) AS driverId,
       arg_min(lap, (milliseconds, driverId, lap)) AS lap, MIN(milliseconds) AS milliseconds
FROM lap_times WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL GROUP BY raceId
"""

FASTEST_PIT_STOP_PER_RACE_SQL = """
SELECT raceId, arg_min(driverId, (milliseconds, driverId, stop)) AS driverId,
       arg_min(stop, (milliseconds, driverId, stop)) AS stop, MIN(milliseconds) AS milliseconds
FROM pit_stops WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL GROUP BY raceId
"""

FASTEST_LAP_BY_SEASON_SQL = """
WITH y AS (SELECT DISTINCT raceId, year FROM races WHERE year IS NOT NULL),
l AS (
  SELECT y.year, l.raceId, l.driverId, l.lap, l.milliseconds
  FROM lap_times l JOIN y ON l.raceId = y.raceId WHERE l.milliseconds IS NOT NULL
)
SELECT year, arg_min(raceId, (milliseconds, raceId, driverId, lap)) AS raceId,
       arg_min(driverId, (milliseconds, raceId, driverId, lap)) AS driverId,
       arg_min(lap, (milliseconds, raceId, driverId, lap)) AS lap,
       MIN(milliseconds) AS milliseconds
FROM l GROUP BY year
"""

BEST_LAP_BY_DRIVER_AT_CIRCUIT_SQL = """
WITH rc AS (SELECT DISTINCT raceId, circuitId FROM races)
SELECT rc.circuitId, l.driverId, MIN(l.milliseconds) AS best_milliseconds,
       COUNT(DISTINCT l.raceId) AS races_driven
FROM lap_times l JOIN rc ON l.raceId = rc.raceId
WHERE rc.circuitId IS NOT NULL AND l.driverId IS NOT NULL
GROUP BY 1, 2 HAVING MIN(l.milliseconds) IS NOT NULL
"""

RACE_WINNERS_SQL = f"""
WITH w AS (
  SELECT DISTINCT CAST(raceId AS INTEGER) AS raceId, CAST(driverId AS INTEGER) AS driverId
  FROM results WHERE {_CLEAN_POSITION} = 1
), y AS (SELECT CAST(raceId AS INTEGER) AS raceId, MIN(year) AS year FROM races GROUP BY 1)
SELECT w.raceId, CAST(y.year AS INTEGER) AS year, w.driverId, d.forename, d.surname
FROM w LEFT JOIN y ON y.raceId = w.raceId
LEFT JOIN drivers d ON CAST(d.driverId AS INTEGER) = w.driverId
"""

POLE_POSITIONS_SQL = """
SELECT DISTINCT raceId, driverId, constructorId FROM qualifying WHERE position = 1
"""
