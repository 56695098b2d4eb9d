"""Cleaning of raw extracts into the declared silver shape.

One declarative rule set per entity: columns not named in a rule are
converted from their raw type to the declared type by name.  Every rule is a
built-in column expression, so a whole cleaning is one projection fused into
the scan's code-generated stage.

Generated ids (``lapTimesId``, ``pitStopsId``) are not part of the cleaned
frame; the warehouse assigns them at load time so that stored rows keep their
ids across loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.cleaning import (
    combine_date_time,
    join_date_time,
    conform,
    marker_to_default,
    marker_to_null,
    parse_date,
    replace_text,
    try_cast,
)
from paddock.plans.entities import MARKER, entity

# Entities whose silver rows carry a generated dense id, and the id column.
GENERATED_IDS = {"lap_times": "lapTimesId", "pit_stops": "pitStopsId"}

# Session-date / session-time column pairs of races: each time column is
# combined with the date column it belongs to.
RACE_SESSIONS = [
    ("date", "time"),
    ("fp1_date", "fp1_time"),
    ("fp2_date", "fp2_time"),
    ("fp3_date", "fp3_time"),
    ("quali_date", "quali_time"),
    ("sprint_date", "sprint_time"),
]

# Numeric columns of results whose marker means zero, with their declared types.
RESULTS_MARKER_ZERO = {
    "position": "int", "fastestLap": "int", "rank": "int", "number": "int",
    "milliseconds": "bigint", "fastestLapSpeed": "double",
}
SPRINT_MARKER_ZERO = {
    "position": "int", "fastestLap": "int", "number": "int", "milliseconds": "bigint",
}


def declared_columns(name: str) -> list[str]:
    """The declared silver columns without a generated id."""
    gen = GENERATED_IDS.get(name)
    return [c for c in entity(name).columns if c != gen]


def _schema_without_id(name: str):
    ent = entity(name)
    gen = GENERATED_IDS.get(name)
    from pyspark.sql.types import StructType
    return StructType([f for f in ent.schema.fields if f.name != gen])


def _races_rules(df: DataFrame) -> dict[str, Column]:
    rules: dict[str, Column] = {}
    for d, t in RACE_SESSIONS:
        rules[d] = parse_date(d)
        rules[t] = combine_date_time(parse_date(d), F.col(t))
    return rules


def _drivers_rules(df: DataFrame) -> dict[str, Column]:
    return {"number": marker_to_null("number"), "code": marker_to_null("code")}


def _constructor_results_rules(df: DataFrame) -> dict[str, Column]:
    return {"status": marker_to_null("status")}


def _results_rules(df: DataFrame) -> dict[str, Column]:
    return {c: marker_to_default(c, t) for c, t in RESULTS_MARKER_ZERO.items()}


def _sprint_rules(df: DataFrame) -> dict[str, Column]:
    rules = {c: marker_to_default(c, t) for c, t in SPRINT_MARKER_ZERO.items()}
    rules["sprintResultsId"] = try_cast("resultId", "int")
    return rules


def _qualifying_rules(df: DataFrame) -> dict[str, Column]:
    return {q: replace_text(q, MARKER, "") for q in ("q1", "q2", "q3")}


def _no_rules(df: DataFrame) -> dict[str, Column]:
    return {}


_RULES: dict[str, Callable[[DataFrame], dict[str, Column]]] = {
    "circuits": _no_rules,          # alt: text to double, marker gives NULL
    "seasons": _no_rules,
    "races": _races_rules,
    "constructors": _no_rules,
    "status": _no_rules,
    "drivers": _drivers_rules,
    "constructor_results": _constructor_results_rules,
    "driver_standings": _no_rules,
    "constructor_standings": _no_rules,
    "lap_times": _no_rules,         # ids narrow to INT, milliseconds stays BIGINT
    "results": _results_rules,
    "sprint_results": _sprint_rules,
    "qualifying": _qualifying_rules,
}


def clean(name: str, raw: DataFrame) -> DataFrame:
    """Cleans a raw extract of ``name`` into its declared silver columns
    (without a generated id).  Pit stops need :func:`clean_pit_stops`."""
    if name == "pit_stops":
        raise ValueError("pit stops need the silver races table: use clean_pit_stops")
    return conform(raw, _schema_without_id(name), _RULES[name](raw))


def race_dates(silver_races: DataFrame) -> DataFrame:
    """One row per raceId with its race date, for lookups from facts.

    When a race has several stored versions, the one from the latest load wins
    (then the latest date), so a lookup can never multiply fact rows.
    """
    order = [F.col("_load_id")] if "_load_id" in silver_races.columns else []
    latest = F.max(F.struct(*order, F.col("date").alias("date")))
    return (silver_races.where(F.col("raceId").isNotNull())
            .groupBy("raceId").agg(latest["date"].alias("race_date")))


def clean_pit_stops(raw: DataFrame, silver_races: DataFrame) -> DataFrame:
    """Cleans raw pit stops: each stop's time of day is combined with its race
    date into a ``yyyy-MM-dd HH:mm:ss`` string (NULL for an unknown race, a
    NULL date or an unparsable time; the row is kept), and ``duration`` becomes
    a double (a ``m:ss.SSS`` text gives NULL)."""
    dates = race_dates(silver_races).withColumnRenamed("raceId", "_race")
    keyed = raw.withColumn("_race", try_cast("raceId", "int"))
    joined = keyed.join(dates, "_race", "left")
    rules = {
        "raceId": F.col("_race"),
        "time": join_date_time("race_date", "time"),
    }
    return conform(joined, _schema_without_id("pit_stops"), rules)


# ------------------------------------------------------------ reference SQL
# Each text states the silver table after one load into an empty warehouse,
# over the raw extracts registered as views under their table names.

def _zero(c: str, t: str) -> str:
    return rf"CASE WHEN {c} = '\N' THEN 0 ELSE TRY_CAST({c} AS {t}) END AS {c}"


def _stamp(d: str, t: str) -> str:
    return (rf"CASE WHEN {d} IS NULL OR {t} IS NULL THEN NULL "
            rf"WHEN {t} = '\N' THEN CAST({d} AS TIMESTAMP) "
            rf"ELSE try_strptime(strftime({d}, '%Y-%m-%d') || ' ' || {t}, '%Y-%m-%d %H:%M:%S') END")


SILVER_CIRCUITS_SQL = """
SELECT CAST(circuitId AS INTEGER) AS circuitId, circuitRef, name, location, country, lat, lng,
       TRY_CAST(alt AS DOUBLE) AS alt, url
FROM circuits
"""

SILVER_CONSTRUCTORS_SQL = """
SELECT CAST(constructorId AS INTEGER) AS constructorId, constructorRef, name, nationality, url
FROM constructors
"""

SILVER_DRIVERS_SQL = r"""
SELECT CAST(driverId AS INTEGER) AS driverId, driverRef, NULLIF(number, '\N') AS number,
       NULLIF(code, '\N') AS code, forename, surname, dob, nationality, url
FROM drivers
"""

SILVER_CONSTRUCTOR_RESULTS_SQL = r"""
SELECT CAST(constructorResultsId AS INTEGER) AS constructorResultsId,
       CAST(raceId AS INTEGER) AS raceId, CAST(constructorId AS INTEGER) AS constructorId,
       points, NULLIF(status, '\N') AS status
FROM constructor_results
"""

SILVER_DRIVER_STANDINGS_SQL = """
SELECT CAST(driverStandingsId AS INTEGER) AS driverStandingsId, CAST(raceId AS INTEGER) AS raceId,
       CAST(driverId AS INTEGER) AS driverId, points, CAST(position AS INTEGER) AS position,
       positionText, CAST(wins AS INTEGER) AS wins
FROM driver_standings
"""

SILVER_CONSTRUCTOR_STANDINGS_SQL = """
SELECT CAST(constructorStandingsId AS INTEGER) AS constructorStandingsId,
       CAST(raceId AS INTEGER) AS raceId, CAST(constructorId AS INTEGER) AS constructorId, points,
       CAST(position AS INTEGER) AS position, positionText, CAST(wins AS INTEGER) AS wins
FROM constructor_standings
"""

SILVER_RESULTS_SQL = f"""
SELECT CAST(resultId AS INTEGER) AS resultId, CAST(raceId AS INTEGER) AS raceId,
       CAST(driverId AS INTEGER) AS driverId, CAST(constructorId AS INTEGER) AS constructorId,
       {_zero("number", "INTEGER")}, CAST(grid AS INTEGER) AS grid, {_zero("position", "INTEGER")},
       positionText, CAST(positionOrder AS INTEGER) AS positionOrder, points,
       CAST(laps AS INTEGER) AS laps, time, {_zero("milliseconds", "BIGINT")},
       {_zero("fastestLap", "INTEGER")}, {_zero("rank", "INTEGER")}, fastestLapTime,
       {_zero("fastestLapSpeed", "DOUBLE")}, CAST(statusId AS INTEGER) AS statusId
FROM results
"""

SILVER_SPRINT_RESULTS_SQL = f"""
SELECT CAST(resultId AS INTEGER) AS sprintResultsId, CAST(raceId AS INTEGER) AS raceId,
       CAST(driverId AS INTEGER) AS driverId, CAST(constructorId AS INTEGER) AS constructorId,
       {_zero("number", "INTEGER")}, CAST(grid AS INTEGER) AS grid, {_zero("position", "INTEGER")},
       positionText, CAST(positionOrder AS INTEGER) AS positionOrder,
       CAST(points AS INTEGER) AS points, CAST(laps AS INTEGER) AS laps, time,
       {_zero("milliseconds", "BIGINT")}, {_zero("fastestLap", "INTEGER")}, fastestLapTime,
       CAST(statusId AS INTEGER) AS statusId
FROM sprint_results
"""

SILVER_QUALIFYING_SQL = r"""
SELECT CAST(qualifyId AS INTEGER) AS qualifyId, CAST(raceId AS INTEGER) AS raceId,
       CAST(driverId AS INTEGER) AS driverId, CAST(constructorId AS INTEGER) AS constructorId,
       CAST(number AS INTEGER) AS number, CAST(position AS INTEGER) AS position,
       replace(q1, '\N', '') AS q1, replace(q2, '\N', '') AS q2, replace(q3, '\N', '') AS q3
FROM qualifying
"""

SILVER_LAP_TIMES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY raceId NULLS FIRST, driverId NULLS FIRST, lap NULLS FIRST,
         position NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST) - 1 AS BIGINT) AS lapTimesId,
       CAST(raceId AS INTEGER) AS raceId, CAST(driverId AS INTEGER) AS driverId,
       CAST(lap AS INTEGER) AS lap, CAST(position AS INTEGER) AS position, time,
       CAST(milliseconds AS BIGINT) AS milliseconds
FROM lap_times
"""

SILVER_RACES_SQL = f"""
WITH r AS (
  SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS d0, try_strptime(fp1_date, '%Y-%m-%d')::DATE AS d1,
         try_strptime(fp2_date, '%Y-%m-%d')::DATE AS d2, try_strptime(fp3_date, '%Y-%m-%d')::DATE AS d3,
         try_strptime(quali_date, '%Y-%m-%d')::DATE AS dq, try_strptime(sprint_date, '%Y-%m-%d')::DATE AS ds
  FROM races
)
SELECT CAST(raceId AS INTEGER) AS raceId, CAST(year AS INTEGER) AS year, CAST(round AS INTEGER) AS round,
       CAST(circuitId AS INTEGER) AS circuitId, name, d0 AS date, {_stamp("d0", "time")} AS time, url,
       d1 AS fp1_date, {_stamp("d1", "fp1_time")} AS fp1_time,
       d2 AS fp2_date, {_stamp("d2", "fp2_time")} AS fp2_time,
       d3 AS fp3_date, {_stamp("d3", "fp3_time")} AS fp3_time,
       dq AS quali_date, {_stamp("dq", "quali_time")} AS quali_time,
       ds AS sprint_date, {_stamp("ds", "sprint_time")} AS sprint_time
FROM r
"""

SILVER_PIT_STOPS_SQL = f"""
WITH rd AS (
  SELECT CAST(raceId AS INTEGER) AS raceId, MAX(try_strptime(date, '%Y-%m-%d')::DATE) AS race_date
  FROM races WHERE raceId IS NOT NULL GROUP BY 1
), p AS (
  SELECT CAST(p.raceId AS INTEGER) AS raceId, CAST(p.driverId AS INTEGER) AS driverId,
         CAST(p.stop AS INTEGER) AS stop, CAST(p.lap AS INTEGER) AS lap,
         strftime({_stamp("rd.race_date", "p.time")}, '%Y-%m-%d %H:%M:%S') AS time,
         TRY_CAST(p.duration AS DOUBLE) AS duration, CAST(p.milliseconds AS BIGINT) AS milliseconds
  FROM pit_stops p LEFT JOIN rd ON CAST(p.raceId AS INTEGER) = rd.raceId
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY raceId NULLS FIRST, driverId NULLS FIRST, stop NULLS FIRST,
         lap NULLS FIRST, time NULLS FIRST, duration NULLS FIRST, milliseconds NULLS FIRST) - 1
         AS INTEGER) AS pitStopsId, *
FROM p
"""
