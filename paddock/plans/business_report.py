"""The five business questions answered in one table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.relational import filter_equals, group_count, left_lookup_join, top_k_by_aggregate
from paddock.plans.analytics import top_circuit_extreme_time
from paddock.plans.profiling import union_all

#: Tables that the report reads.
TABLES = ("drivers", "driver_standings", "constructors", "constructor_standings", "races", "circuits", "results")


def business_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per question, from the cleaned ``TABLES``: the id and name of the driver,
    team or circuit that answers it, and the count or time that decided.

    The questions are those of :mod:`paddock.plans.analytics`.  A question without an
    answer, for example because the winner has no name, keeps its row with NULLs.
    """
    drivers, driver_standings = tables["drivers"], tables["driver_standings"]
    team_wins = filter_equals(tables["constructor_standings"], "wins", 1)
    counted = {
        "driver_most_races": (driver_standings, drivers, "driverId"),
        "driver_most_wins": (filter_equals(driver_standings, "wins", 1), drivers, "driverId"),
        "constructor_most_wins": (team_wins, tables["constructors"], "constructorId"),
        "most_raced_circuit": (tables["races"], tables["circuits"], "circuitId"),
    }
    none = F.lit(None)
    answers = []
    for question, (rows, names, key) in counted.items():
        winner = top_k_by_aggregate(group_count(rows.where(F.col(key).isNotNull()), key, "value"), "value", [key])
        person = key == "driverId"
        answers.append(names.join(F.broadcast(winner), key).select(
            F.lit(question).alias("question"), F.col(key).alias("subject_id"),
            (F.col("forename") if person else none).alias("forename"),
            F.col("surname" if person else "name").alias("name"), none.alias("raceId"), "value"))
    slowest = top_circuit_extreme_time(tables["races"], tables["results"], drivers)
    answers.append(slowest.select(F.lit("top_circuit_extreme_time").alias("question"), F.col("DriverId").alias("subject_id"),
                                  "forename", F.col("surname").alias("name"), "raceId",
                                  F.col("min_milliseconds").alias("value")))
    typed = [answer.select("question", F.col("subject_id").cast("bigint"), F.col("forename").cast("string"), "name",
                           F.col("raceId").cast("bigint"), F.col("value").cast("bigint")) for answer in answers]
    questions = drivers.sparkSession.createDataFrame([(name,) for name in (*counted, "top_circuit_extreme_time")],
                                                     "question string")
    return left_lookup_join(questions, union_all(typed), "question", ["subject_id", "forename", "name", "raceId", "value"])
