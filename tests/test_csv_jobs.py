"""Loads and reports that start from CSV files."""

from __future__ import annotations

import csv

from paddock import jobs
from paddock.plans.business_report import business_report
from paddock.plans.entities import ENTITIES, GOLD, SILVER

from conftest import multiset


def _write(folder, spark, sf_dir, names):
    for name in names:
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        with open(folder / f"{name}.csv", "w", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(reversed(df.columns))
            writer.writerows(row[::-1] for row in df.collect())


def test_all_entities_load_from_csv_and_again(spark, sf001, tmp_path):
    _write(tmp_path, spark, sf001, ENTITIES)
    wh = jobs.new_warehouse(spark, "csv-test")
    first = jobs.csv_warehouse_load(spark, str(tmp_path), wh).collect()
    assert len(first) == sum(len(e.columns) for e in ENTITIES.values()) + sum(
        len(ENTITIES[n].columns) for n in ("circuits", "seasons", "races", "constructors", "status", "drivers",
                                           "driver_standings", "constructor_standings", "results"))
    from_parquet = jobs.new_warehouse(spark, "parquet-test")
    from_parquet.full_load(sf001, tables=list(ENTITIES), promoted=["seasons"])
    for name in ENTITIES:
        assert multiset(wh.read(SILVER, name).collect()) == multiset(from_parquet.read(SILVER, name).collect()), name
    assert wh.read(GOLD, "seasons").count() == wh.read(SILVER, "seasons").count() > 0
    assert multiset(jobs.csv_warehouse_load(spark, str(tmp_path), wh).collect()) == multiset(first)


def test_report_answers_as_the_single_questions(spark, sf001, tmp_path):
    _write(tmp_path, spark, sf001, ["drivers", "driver_standings", "constructors", "constructor_standings", "races",
                                    "circuits", "results"])
    found = {row.question: tuple(row)[1:] for row in jobs.csv_business_report(spark, str(tmp_path)).collect()}
    assert len(found) == 5
    for question in ("driver_most_races", "driver_most_wins"):
        _, forename, name, race, value = found[question]
        assert [(forename, name, value)] == [tuple(r) for r in getattr(jobs, question)(spark, sf001).collect()]
        assert race is None
    team = jobs.constructor_most_wins(spark, sf001).first()
    assert found["constructor_most_wins"][2:] == (team[0], None, team[1])
    circuit = jobs.most_raced_circuit(spark, sf001).first()
    assert found["most_raced_circuit"] == (circuit[0], None, circuit[1], None, circuit[2])
    race, driver, forename, surname, time = jobs.top_circuit_extreme_time(spark, sf001).first()
    assert found["top_circuit_extreme_time"] == (driver, forename, surname, race, time)


def test_questions_without_an_answer_keep_their_row(spark, sf001):
    empty = {name: jobs.gold(spark, sf001, name).limit(0) for name in (
        "drivers", "driver_standings", "constructors", "constructor_standings", "races", "circuits", "results")}
    rows = business_report(empty).collect()
    assert len(rows) == 5 and all(tuple(row)[1:] == (None,) * 5 for row in rows)
