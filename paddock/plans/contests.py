"""Who beat whom: overtakes on the road, titles over a season, drivers beyond their cars.

* :func:`overtakes_per_driver` -- places won and lost from lap to lap;
* :func:`title_deciders` -- the race after which a season's title was safe;
* :func:`driver_and_car_effects` -- drivers rated with the car taken out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.grouped import spread_groups
from paddock.plans.race_reports import with_running_order
from paddock.sources.storage import checkpoint_frame


def _calendar(races: DataFrame) -> DataFrame:
    """Date and year of each race; where its rows disagree, the largest hold."""
    return (races.groupBy("raceId").agg(F.max(F.struct("date", "year")).alias("_r"))
            .select("raceId", "_r.date", "_r.year"))


def overtakes_per_driver(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How often each driver overtook and was overtaken in every race.

    A driver overtakes another on a lap when the running order of the two turns
    round since the lap before, and both have times for the two laps.  It counts
    as made in the pits if the overtaken driver stopped on either lap.

    Laps and stops are hashed by race once, over more tasks the more there are.  The cars of one lap then meet in one
    array, whose length is the size of the field, so no pairs are shuffled.
    """
    laps = lap_times.select("raceId", "driverId", "lap", "milliseconds",
                            F.lit(False).alias("_stop"))
    stops = pit_stops.select("raceId", "driverId", F.explode(F.array(
        F.col("lap"), F.col("lap") + 1)).alias("lap"),
        F.lit(None).cast("bigint").alias("milliseconds"), F.lit(True).alias("_stop"))
    once = (spread_groups(laps.unionByName(stops), "raceId").groupBy("raceId", "driverId", "lap")
            .agg(F.min("milliseconds").alias("_ms"), F.max("_stop").alias("stopped"),
                 F.min("_stop").alias("_no_lap"))
            .where(~F.col("_no_lap")))
    driver = Window.partitionBy("raceId", "driverId").orderBy("lap")
    before = F.when(F.lag("lap").over(driver) == F.col("lap") - 1,
                    F.lag("running_order").over(driver))
    cars = (with_running_order(once).withColumn("before", before).groupBy("raceId", "lap")
            .agg(F.collect_list(F.struct("driverId", "before", F.col("running_order").alias("now"),
                                         "stopped")).alias("cars")))

    def passed(winner, loser):
        return (loser["before"] < winner["before"]) & (loser["now"] > winner["now"])

    def count(condition):
        return F.size(F.filter("cars", condition))

    def counts(car):
        return F.struct(
            car["driverId"].alias("driverId"),
            count(lambda o: passed(car, o) & ~o["stopped"]).alias("made_on_track"),
            count(lambda o: passed(car, o) & o["stopped"]).alias("made_in_pits"),
            count(lambda o: passed(o, car) & ~car["stopped"]).alias("lost_on_track"),
            count(lambda o: passed(o, car) & car["stopped"]).alias("lost_in_pits"))

    kinds = ("made_on_track", "made_in_pits", "lost_on_track", "lost_in_pits")
    return (cars.select("raceId", F.inline(F.transform("cars", counts)))
            .groupBy("raceId", "driverId").agg(*[F.sum(k).alias(k) for k in kinds]))


OVERTAKES_PER_DRIVER_SQL = """
WITH laps AS (
  SELECT raceId, driverId, lap, MIN(milliseconds) AS ms FROM lap_times GROUP BY ALL
), elapsed AS (
  SELECT raceId, driverId, lap,
         COALESCE(SUM(ms) OVER (PARTITION BY raceId, driverId ORDER BY lap), 0) AS ms FROM laps
), placed AS (
  SELECT raceId, driverId, lap,
         ROW_NUMBER() OVER (PARTITION BY raceId, lap ORDER BY ms, driverId) AS place FROM elapsed
), moves AS (
  SELECT n.raceId, n.driverId, n.lap, p.place AS before, n.place AS now,
         EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = n.raceId
                 AND s.driverId = n.driverId AND s.lap IN (n.lap - 1, n.lap)) AS stopped
  FROM placed n JOIN placed p
    ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
), passes AS (
  SELECT a.raceId, a.driverId AS winner, b.driverId AS loser, b.stopped
  FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap
    AND b.before < a.before AND a.now < b.now
), counted AS (
  SELECT raceId, driverId, 0 AS mt, 0 AS mp, 0 AS lt, 0 AS lp FROM laps
  UNION ALL SELECT raceId, winner, (NOT stopped)::INT, stopped::INT, 0, 0 FROM passes
  UNION ALL SELECT raceId, loser, 0, 0, (NOT stopped)::INT, stopped::INT FROM passes
)
SELECT raceId, driverId, SUM(mt)::BIGINT AS made_on_track, SUM(mp)::BIGINT AS made_in_pits,
       SUM(lt)::BIGINT AS lost_on_track, SUM(lp)::BIGINT AS lost_in_pits
FROM counted GROUP BY raceId, driverId
"""


def title_deciders(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the race after which the drivers' title could no longer be lost.

    That is the first race after which one driver's total exceeds every other
    driver's by more than the best scores of all later races together.  Copies of a
    result count once, results of unknown races are left out, and a season that
    ends level has NULLs.

    Points are never negative, so only the leader at the end of a season can have
    decided it, and the best rival so far is the largest total that any rival has
    reached.  A race thus shrinks to one row before races are compared.
    """
    scored = None
    for table in (results, sprint_results):
        once = (table.select("resultId", "raceId", "driverId",
                             F.col("points").cast("double").alias("points"))
                .dropDuplicates(["resultId"]))
        scored = once if scored is None else scored.unionByName(once)
    line = Window.partitionBy("year", "driverId").orderBy("date", "raceId")
    totals = (scored.groupBy("raceId", "driverId").agg(F.sum("points").alias("score"))
              .join(_calendar(races), "raceId")
              .withColumn("total", F.coalesce(F.sum("score").over(line), F.lit(0.0))))
    leader = totals.groupBy("year").agg(F.max(F.struct("total", "driverId")).alias("_l"),
                                        F.min("driverId").alias("_a"), F.max("driverId").alias("_b"))
    own = F.col("driverId") == F.col("_l.driverId")
    by_race = (totals.join(leader, "year")
               .groupBy("year", "date", "raceId", F.col("_l.driverId").alias("driverId"),
                        (F.col("_a") == F.col("_b")).alias("alone"))
               .agg(F.max("score").alias("best"), F.max(F.when(own, F.col("total"))).alias("own"),
                    F.max(F.when(~own, F.col("total"))).alias("rival")))
    season = Window.partitionBy("year").orderBy("date", "raceId")
    so_far = season.rowsBetween(Window.unboundedPreceding, 0)
    later = season.rowsBetween(1, Window.unboundedFollowing)
    total = F.coalesce(F.max("own").over(so_far), F.lit(0.0))
    reach = (F.coalesce(F.max("rival").over(so_far), F.lit(0.0))
             + F.coalesce(F.sum("best").over(later), F.lit(0.0)))
    row = F.struct("date", "raceId", "driverId", F.col("total"),
                   F.count(F.lit(1)).over(later).alias("races_left"))
    return (by_race.withColumn("total", total)
            .select("year", F.when(F.col("alone") | (F.col("total") - reach > 0.001), row).alias("_d"))
            .groupBy("year").agg(F.min("_d").alias("_d"))
            .select("year", "_d.raceId", "_d.driverId", "_d.total", "_d.races_left"))


TITLE_DECIDERS_SQL = """
WITH calendar AS (
  SELECT raceId, year, date FROM races
  QUALIFY ROW_NUMBER() OVER (PARTITION BY raceId
                             ORDER BY date DESC NULLS LAST, year DESC NULLS LAST) = 1
), scored AS (
  SELECT raceId, driverId, points FROM results
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
  UNION ALL
  SELECT raceId, driverId, points FROM sprint_results
  QUALIFY ROW_NUMBER() OVER (PARTITION BY resultId) = 1
), scores AS (
  SELECT c.year, c.date, raceId, driverId, SUM(points) AS score
  FROM scored JOIN calendar c USING (raceId) GROUP BY ALL
), run AS (
  SELECT year, date, raceId, MAX(score) AS best FROM scores GROUP BY ALL
), left_over AS (
  SELECT *, COALESCE(SUM(best) OVER w, 0) AS open, COUNT(*) OVER w AS races_left FROM run
  WINDOW w AS (PARTITION BY year ORDER BY date, raceId
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), grid AS (
  SELECT l.*, d.driverId, COALESCE((
    SELECT SUM(score) FROM scores s WHERE s.year = l.year AND s.driverId = d.driverId
      AND (s.date, s.raceId) <= (l.date, l.raceId)), 0) AS total
  FROM left_over l JOIN (SELECT DISTINCT year, driverId FROM scores) d USING (year)
), ranked AS (
  SELECT *, LEAD(total) OVER (PARTITION BY year, raceId ORDER BY total DESC) AS rival,
         ROW_NUMBER() OVER (PARTITION BY year, raceId ORDER BY total DESC) AS place FROM grid
), decided AS (
  SELECT * FROM ranked WHERE place = 1 AND (rival IS NULL OR total - rival - open > 0.001)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY year ORDER BY date, raceId) = 1
)
SELECT y.year, d.raceId, d.driverId, d.total, d.races_left
FROM (SELECT DISTINCT year FROM run) y LEFT JOIN decided d USING (year)
"""


def driver_and_car_effects(results: DataFrame, races: DataFrame, drivers: DataFrame,
                           penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """Rates drivers with the car taken out.

    A result scores the share of the race's other results that it beat, equal ones
    by half.  Every driver and every car (a constructor in one year) has one effect;
    together they minimise the squared errors of ``score - 0.5 - driver - car`` plus
    ``penalty`` times the squared effects.  Copies of a result count once; results of
    unknown races and races with one result are left out.

    Results shrink to one row per driver and car.  The driver effects follow from the
    car effects, so only those are solved for, by conjugate gradients: a turn is one
    join and two groupings, and only its sums reach the driver program.  It ends when
    no effect can be off by more than ``tolerance``.
    """
    race = Window.partitionBy("raceId")
    others = F.count(F.lit(1)).over(race) - 1
    beaten = F.rank().over(race.orderBy(F.desc("positionOrder"))) - 1
    level = F.count(F.lit(1)).over(Window.partitionBy("raceId", "positionOrder")) - 1
    scores = (results.select("resultId", "raceId", "driverId", "constructorId", "positionOrder")
              .dropDuplicates(["resultId"]).join(_calendar(races), "raceId")
              .withColumns({"_others": others, "_beaten": beaten + level / 2})
              .where("_others > 0").withColumn("score", F.col("_beaten") / F.col("_others")))
    car, driver = ["constructorId", "year"], Window.partitionBy("driverId")
    pairs = checkpoint_frame(
        scores.groupBy("driverId", *car).agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
        .withColumn("excess", F.col("score") - F.col("n") / 2)
        .withColumn("weight", F.sum("n").over(driver) + penalty))

    through_drivers = F.sum(F.col("n") * F.col("_driver"))
    start = (pairs.withColumn("_driver", F.sum("excess").over(driver) / F.col("weight"))
             .groupBy(*car).agg((F.sum("n") + penalty).alias("size"),
                                (F.sum("excess") - through_drivers).alias("rest")))
    cars = checkpoint_frame(start.select(*car, "size", F.lit(0.0).alias("effect"), "rest",
                                         (F.col("rest") / F.col("size")).alias("step")))
    # All eigenvalues are at least the penalty, so the rest bounds the error.
    left = cars.agg(F.sum(F.col("rest") ** 2)).first()[0] or 0.0
    while left ** 0.5 > tolerance * penalty:
        moved = (pairs.join(cars.select(*car, "step"), car)
                 .withColumn("_driver", F.sum(F.col("n") * F.col("step")).over(driver) / F.col("weight"))
                 .groupBy(*car).agg(through_drivers.alias("_back")))
        cars = checkpoint_frame(cars.join(moved, car).withColumn(
            "image", F.col("size") * F.col("step") - F.col("_back")).drop("_back"))
        rest, image, size = F.col("rest"), F.col("image"), F.col("size")
        sums = cars.agg(F.sum(rest * rest / size).alias("now"), F.sum(F.col("step") * image).alias("curve"))
        now, curve = sums.first()
        length = now / curve
        new_rest = rest - length * image
        following, left = cars.agg(F.sum(new_rest ** 2 / size), F.sum(new_rest ** 2)).first()
        cars = cars.select(*car, "size", (F.col("effect") + length * F.col("step")).alias("effect"),
                           new_rest.alias("rest"),
                           (new_rest / size + following / now * F.col("step")).alias("step"))
    results_of = F.sum("n")
    of_cars = F.sum(F.col("n") * F.col("effect"))
    return (pairs.join(cars.select(*car, "effect"), car).groupBy("driverId")
            .agg(results_of.alias("results"), (F.sum("score") / results_of).alias("mean_score"),
                 ((F.sum("excess") - of_cars) / (results_of + penalty)).alias("driver_effect"),
                 (of_cars / results_of).alias("car_effect"))
            .join(drivers.select("driverId", "surname"), "driverId", "left")
            .select("driverId", "surname", "results", "mean_score", "driver_effect", "car_effect"))
