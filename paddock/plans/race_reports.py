"""Race reports that follow a race or a season step by step.

* :func:`race_lap_chart` -- running order and gaps after every lap;
* :func:`stint_pace` -- pace between pit stops;
* :func:`teammate_head_to_head` -- who finished and qualified ahead;
* :func:`standings_reconciliation` -- stored standings against summed points;
* :func:`constructor_season_champions` -- the leading team of every season;
* :func:`race_results_mart` -- results with the names of all they refer to.

The first two hash the laps by race once, over more tasks the more there are: every later grouping and window is
by race and something else, so Spark needs no further shuffle.  A race has some
hundreds or thousands of laps however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.cleaning import parse_date
from paddock.operators.grouped import spread_groups


def race_lap_chart(lap_times: DataFrame) -> DataFrame:
    """Running order after each lap, from the summed lap times.

    Copies of a lap (same race, driver and lap) count once, a lap without a
    time adds nothing, and ties go to the smallest driverId.
    """
    laps = (spread_groups(lap_times.select("raceId", "driverId", "lap", "milliseconds"), "raceId")
            .groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("_ms")))
    order = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms", "driverId")
    elapsed = F.col("elapsed_ms")
    return (with_running_order(laps)
            .select("raceId", "lap", "driverId", "elapsed_ms", "running_order",
                    (elapsed - F.first("elapsed_ms").over(order)).alias("gap_ms"),
                    (elapsed - F.lag("elapsed_ms").over(order)).alias("interval_ms")))


def with_running_order(laps: DataFrame) -> DataFrame:
    """Adds ``elapsed_ms`` and ``running_order`` to laps that occur once each and
    have their time in ``_ms``."""
    so_far = (Window.partitionBy("raceId", "driverId").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, 0))
    order = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms", "driverId")
    return (laps.withColumn("elapsed_ms", F.coalesce(F.sum("_ms").over(so_far), F.lit(0)))
            .withColumn("running_order", F.row_number().over(order)))


RACE_LAP_CHART_SQL = """
WITH laps AS (
  SELECT raceId, driverId, lap, MIN(milliseconds) AS ms FROM lap_times GROUP BY ALL
), e AS (
  SELECT raceId, lap, driverId, CAST(COALESCE(SUM(ms) OVER (
           PARTITION BY raceId, driverId ORDER BY lap), 0) AS BIGINT) AS elapsed_ms
  FROM laps
)
SELECT raceId, lap, driverId, elapsed_ms,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS running_order,
       elapsed_ms - FIRST_VALUE(elapsed_ms) OVER w AS gap_ms,
       elapsed_ms - LAG(elapsed_ms) OVER w AS interval_ms
FROM e WINDOW w AS (PARTITION BY raceId, lap ORDER BY elapsed_ms, driverId)
"""


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length, best and median lap and pace trend of every stint.

    A stop on lap n ends a stint with that lap.  Laps and stops are laid in one
    line per race and driver; the stops before a lap number its stint.  Stops
    without a lap are left out.  The trend
    is the slope of lap time over lap, NULL for a single lap.
    """
    laps = lap_times.select("raceId", "driverId", "lap", F.lit(0).alias("_stop"), "milliseconds")
    stops = pit_stops.where(F.col("lap").isNotNull()).select("raceId", "driverId", "lap", F.lit(1).alias("_stop"),
                             F.lit(None).cast("bigint").alias("milliseconds"))
    line = (spread_groups(laps.unionByName(stops), "raceId")
            .groupBy("raceId", "driverId", "lap", "_stop").agg(F.min("milliseconds").alias("_ms")))
    before = (Window.partitionBy("raceId", "driverId").orderBy("lap", "_stop")
              .rowsBetween(Window.unboundedPreceding, 0))
    numbered = (line.withColumn("stint", (F.sum("_stop").over(before) + 1).cast("int"))
                .where(F.col("_stop") == 0))
    n = F.count(F.lit(1))
    return numbered.groupBy("raceId", "driverId", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), n.alias("laps"),
        F.min("_ms").alias("best_ms"), F.median("_ms").alias("median_ms"),
        F.when(n > 1, F.regr_slope("_ms", "lap")).alias("trend_ms_per_lap"))


STINT_PACE_SQL = """
WITH laps AS (
  SELECT raceId, driverId, lap, MIN(milliseconds) AS ms FROM lap_times GROUP BY ALL
), stops AS (
  SELECT DISTINCT raceId, driverId, lap AS stop_lap FROM pit_stops
), numbered AS (
  SELECT l.raceId, l.driverId, l.lap, l.ms, 1 + COUNT(s.stop_lap) AS stint
  FROM laps l LEFT JOIN stops s
    ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.stop_lap < l.lap
  GROUP BY ALL
)
SELECT raceId, driverId, CAST(stint AS INTEGER) AS stint, MIN(lap) AS first_lap,
       MAX(lap) AS last_lap, COUNT(*) AS laps, MIN(ms) AS best_ms,
       CAST(MEDIAN(ms) AS DOUBLE) AS median_ms,
       CASE WHEN COUNT(*) > 1 THEN REGR_SLOPE(ms, lap) END AS trend_ms_per_lap
FROM numbered GROUP BY raceId, driverId, stint
"""


def teammate_head_to_head(results: DataFrame, qualifying: DataFrame,
                          drivers: DataFrame) -> DataFrame:
    """How often each of two teammates finished and qualified ahead.

    Teammates drive for one constructor in one race.  A driver with several rows
    there takes part once, with the best place; equal places count for neither.
    The pairs of a team are bounded by the cars it enters, not by the table.
    """
    places = (results.select(F.lit("race").alias("_kind"), "raceId", "constructorId", "driverId",
                             F.col("positionOrder").alias("_place"))
              .unionByName(qualifying.select(
                  F.lit("qualifying").alias("_kind"), "raceId", "constructorId", "driverId",
                  F.col("position").alias("_place")))
              .groupBy("_kind", "raceId", "constructorId", "driverId")
              .agg(F.min("_place").alias("_place")))
    mates = places.withColumnsRenamed({"driverId": "teammateId", "_place": "_other"})
    pairs = (places.join(mates, ["_kind", "raceId", "constructorId"])
             .where(F.col("driverId") < F.col("teammateId")))
    race, quali = F.col("_kind") == "race", F.col("_kind") == "qualifying"
    ahead, behind = F.col("_place") < F.col("_other"), F.col("_place") > F.col("_other")
    counts = pairs.groupBy("constructorId", "driverId", "teammateId").agg(
        F.count_if(race).alias("races"), F.count_if(race & ahead).alias("race_ahead"),
        F.count_if(race & behind).alias("race_behind"), F.count_if(quali).alias("qualifyings"),
        F.count_if(quali & ahead).alias("quali_ahead"),
        F.count_if(quali & behind).alias("quali_behind"))
    names = drivers.select("driverId", "surname")
    mate_names = drivers.select(F.col("driverId").alias("teammateId"),
                                F.col("surname").alias("teammate_surname"))
    return (counts.join(names, "driverId", "left").join(mate_names, "teammateId", "left")
            .select("constructorId", "driverId", "teammateId", "surname", "teammate_surname",
                    "races", "race_ahead", "race_behind", "qualifyings", "quali_ahead",
                    "quali_behind"))


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH r AS (
  SELECT raceId, constructorId, driverId, MIN(positionOrder) AS p FROM results GROUP BY ALL
), q AS (
  SELECT raceId, constructorId, driverId, MIN(position) AS p FROM qualifying GROUP BY ALL
), met AS (
  SELECT a.constructorId, a.driverId, b.driverId AS teammateId, 1 AS race, 0 AS quali,
         a.p AS p, b.p AS o
  FROM r a JOIN r b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
    AND a.driverId < b.driverId
  UNION ALL
  SELECT a.constructorId, a.driverId, b.driverId, 0, 1, a.p, b.p
  FROM q a JOIN q b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
    AND a.driverId < b.driverId
)
SELECT m.constructorId, m.driverId, m.teammateId, d.surname, t.surname AS teammate_surname,
       COUNT(*) FILTER (race = 1) AS races,
       COUNT(*) FILTER (race = 1 AND p < o) AS race_ahead,
       COUNT(*) FILTER (race = 1 AND p > o) AS race_behind,
       COUNT(*) FILTER (quali = 1) AS qualifyings,
       COUNT(*) FILTER (quali = 1 AND p < o) AS quali_ahead,
       COUNT(*) FILTER (quali = 1 AND p > o) AS quali_behind
FROM met m LEFT JOIN drivers d ON d.driverId = m.driverId
  LEFT JOIN drivers t ON t.driverId = m.teammateId
GROUP BY ALL
"""


def _entrants(rows: DataFrame) -> DataFrame:
    """The points of each result once for its driver and once for its constructor."""
    return rows.select("raceId", "points", F.inline(F.array(
        F.struct(F.lit("driver").alias("standings"), F.col("driverId").alias("entity_id")),
        F.struct(F.lit("constructor").alias("standings"),
                 F.col("constructorId").alias("entity_id")))))


def standings_reconciliation(driver_standings: DataFrame, constructor_standings: DataFrame,
                             results: DataFrame, sprint_results: DataFrame,
                             races: DataFrame) -> DataFrame:
    """Stored season points of every standings row beside the points summed from
    race and sprint results up to that race.

    Copies (equal ids) count once.  Races are ordered by date, then raceId; where
    rows of a race disagree, the largest (date, year) holds.  Standings and results
    of unknown races are left out.
    """
    calendar = (races.groupBy("raceId").agg(F.max(F.struct("date", "year")).alias("_r"))
                .select("raceId", "_r.date", "_r.year"))
    scored = None
    for table in (results, sprint_results):
        once = table.select("resultId", "raceId", "driverId", "constructorId",
                            F.col("points").cast("double").alias("points")).dropDuplicates(["resultId"])
        scored = once if scored is None else scored.unionByName(once)
    points = (_entrants(scored).groupBy("standings", "entity_id", "raceId")
              .agg(F.sum("points").alias("_points"))
              .withColumns({"standings_id": F.lit(None).cast("bigint"),
                            "stored_points": F.lit(None).cast("double")}))
    stored = None
    for kind, table in (("driver", driver_standings), ("constructor", constructor_standings)):
        rows = (table.dropDuplicates([f"{kind}StandingsId"])
                .select(F.lit(kind).alias("standings"), F.col(f"{kind}Id").alias("entity_id"),
                        "raceId", F.lit(0.0).alias("_points"),
                        F.col(f"{kind}StandingsId").alias("standings_id"),
                        F.col("points").alias("stored_points")))
        stored = rows if stored is None else stored.unionByName(rows)
    # The default frame ends with the last row of the same race, so a standings
    # row sees that race's points whichever of them comes first.
    season = Window.partitionBy("standings", "entity_id", "year").orderBy("date", "raceId")
    return (points.unionByName(stored).join(calendar, "raceId")
            .withColumn("computed_points", F.coalesce(F.sum("_points").over(season), F.lit(0.0)))
            .where(F.col("standings_id").isNotNull())
            .select("standings", "standings_id", "raceId", "year", "entity_id", "stored_points",
                    "computed_points",
                    (F.col("stored_points") - F.col("computed_points")).alias("difference")))


STANDINGS_RECONCILIATION_SQL = """
WITH calendar AS (
  SELECT raceId, year, date FROM races
  QUALIFY ROW_NUMBER() OVER (PARTITION BY raceId
                             ORDER BY date DESC NULLS LAST, year DESC NULLS LAST) = 1
), scored AS (
  SELECT raceId, driverId, constructorId, points FROM results
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
  UNION ALL
  SELECT raceId, driverId, constructorId, CAST(points AS DOUBLE) FROM sprint_results
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
), dated AS (
  SELECT s.*, c.year, c.date FROM scored s JOIN calendar c USING (raceId)
), stored AS (
  SELECT DISTINCT 'driver' AS standings, driverStandingsId AS standings_id, raceId,
         driverId AS entity_id, points FROM driver_standings
  UNION ALL
  SELECT DISTINCT 'constructor', constructorStandingsId, raceId, constructorId, points
  FROM constructor_standings
), summed AS (
  SELECT s.standings, s.standings_id, s.raceId, c.year, s.entity_id, s.points AS stored_points,
         COALESCE(SUM(d.points), 0.0) AS computed_points
  FROM stored s JOIN calendar c USING (raceId)
  LEFT JOIN dated d ON d.year = c.year AND (d.date, d.raceId) <= (c.date, c.raceId)
    AND s.entity_id = CASE s.standings WHEN 'driver' THEN d.driverId ELSE d.constructorId END
  GROUP BY ALL
)
SELECT *, stored_points - computed_points AS difference FROM summed
"""


def constructor_season_champions(constructor_standings: DataFrame, races: DataFrame,
                                 constructors: DataFrame) -> DataFrame:
    """Per season, the constructor with the most points after the last race that
    has standings (largest round, then raceId); ties go to the smallest
    constructorId.  Each race is reduced to its leader before the season is known."""
    leaders = (constructor_standings.groupBy("raceId")
               .agg(F.max(F.struct("points", (-F.col("constructorId")).alias("_neg"), "wins"))
                    .alias("_b")))
    last = (races.select("raceId", "year", "round").distinct().join(leaders, "raceId")
            .groupBy("year").agg(F.max(F.struct("round", "raceId", "_b")).alias("_l")))
    return (last.select("year", "_l.raceId", (-F.col("_l._b._neg")).alias("constructorId"),
                        "_l._b.points", "_l._b.wins")
            .join(constructors.select("constructorId", "name"), "constructorId", "left")
            .select("year", "raceId", "constructorId", "name", "points", "wins"))


CONSTRUCTOR_SEASON_CHAMPIONS_SQL = """
WITH leaders AS (
  SELECT raceId, constructorId, points, wins FROM constructor_standings
  QUALIFY ROW_NUMBER() OVER (PARTITION BY raceId ORDER BY points DESC NULLS LAST,
                             constructorId, wins DESC NULLS LAST) = 1
), last AS (
  SELECT r.year, r.raceId, l.constructorId, l.points, l.wins
  FROM races r JOIN leaders l USING (raceId)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.year ORDER BY r.round DESC, r.raceId DESC) = 1
)
SELECT l.year, CAST(l.raceId AS INTEGER) AS raceId,
       CAST(l.constructorId AS INTEGER) AS constructorId, c.name, l.points, l.wins
FROM last l LEFT JOIN constructors c USING (constructorId)
"""


def race_results_mart(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame, status: DataFrame) -> DataFrame:
    """Each result with its race, circuit, driver, constructor and finishing status.

    ``results`` is cleaned; the others are raw extracts.  Copies of a result (same
    resultId) count once and no result is dropped: what an id does not find is NULL.
    Where rows of a race disagree, the largest by (date, year, round, circuitId,
    name) holds for all race columns.
    """
    once = results.dropDuplicates(["resultId"]).select(
        "resultId", "raceId", "driverId", "constructorId", "statusId", "grid", "position",
        "points", "laps")
    whole = [F.col(c).cast("int").alias(c) for c in ("year", "round", "circuitId")]
    race = (races.groupBy(F.col("raceId").cast("int").alias("raceId"))
            .agg(F.max(F.struct("date", *whole, "name")).alias("_r"))
            .select("raceId", "_r.year", "_r.round", F.col("_r.name").alias("race_name"),
                    parse_date("_r.date").alias("race_date"), "_r.circuitId"))

    def named(table: DataFrame, key: str, **columns: str) -> DataFrame:
        return table.select(F.col(key).cast("int").alias(key),
                            *[F.col(c).alias(name) for name, c in columns.items()])

    places = named(circuits, "circuitId", circuit_name="name", country="country")
    return (once.join(race.join(places, "circuitId", "left"), "raceId", "left")
            .join(named(drivers, "driverId", forename="forename", surname="surname"),
                  "driverId", "left")
            .join(named(constructors, "constructorId", constructor_name="name"),
                  "constructorId", "left")
            .join(named(status, "statusId", status="status"), "statusId", "left")
            .select("resultId", "raceId", "year", "round", "race_name", "race_date",
                    "circuit_name", "country", "driverId", "forename", "surname",
                    "constructor_name", "grid", "position", "points", "laps", "status"))


RACE_RESULTS_MART_SQL = r"""
WITH race AS (
  SELECT * FROM races
  QUALIFY ROW_NUMBER() OVER (PARTITION BY raceId ORDER BY date DESC NULLS LAST,
    year DESC NULLS LAST, round DESC NULLS LAST, circuitId DESC NULLS LAST,
    name DESC NULLS LAST) = 1
), once AS (
  SELECT * FROM results QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
)
SELECT CAST(o.resultId AS INTEGER) AS resultId, CAST(o.raceId AS INTEGER) AS raceId, r.year,
       r.round, r.name AS race_name, TRY_CAST(r.date AS DATE) AS race_date,
       c.name AS circuit_name, c.country, CAST(o.driverId AS INTEGER) AS driverId, d.forename,
       d.surname, t.name AS constructor_name, o.grid,
       CASE WHEN o.position = '\N' THEN 0 ELSE TRY_CAST(o.position AS INTEGER) END AS position,
       o.points, o.laps, s.status
FROM once o LEFT JOIN race r USING (raceId) LEFT JOIN circuits c ON c.circuitId = r.circuitId
  LEFT JOIN drivers d ON d.driverId = o.driverId
  LEFT JOIN constructors t ON t.constructorId = o.constructorId
  LEFT JOIN status s ON s.statusId = o.statusId
"""
