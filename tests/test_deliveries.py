"""Deliveries compared before a load, fact rows held until their ids are known, and
timing boards that follow a stream of laps; all on small hand-written rows."""

from __future__ import annotations

import re

import pytest

from paddock.plans import quarantine
from paddock.plans.extract_diff import compare_extract, compare_extracts
from paddock.plans.quarantine import Quarantine

from conftest import multiset


def test_changes_between_deliveries(spark):
    schema = "id int, name string, points double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, None),
                                 (5, "e", 5.0), (5, "e", 5.0)], schema)
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b ", 2.0), (4, None, None), (5, "e", None),
                                 (6, None, None)], schema)
    out = {r.id: (r.change, r.changed_columns) for r in compare_extract(old, new).collect()}
    assert out == {2: ("changed", ["name", "points"]), 3: ("removed", []), 5: ("changed", ["points"]),
                   6: ("added", [])}
    assert compare_extract(new, new).collect() == []
    assert compare_extract(old.limit(0), new.limit(0)).collect() == []
    wider = new.selectExpr("id", "name", "points", "if(id = 1, 'x', null) AS code")
    assert [tuple(r) for r in compare_extracts({"t": new}, {"t": wider, "u": old}).collect()] == [
        ("t", 1, "changed", ["code"])]


RESULTS = [(1, 1, 7, 1), (2, 1, 8, 1), (3, 2, 7, 1), (4, 2, 8, 1), (4, 2, 8, 1), (5, 2, 9, 1), (6, None, 7, None)]


def _first_delivery(spark):
    return {"races": spark.createDataFrame([(1,)], "raceId int"),
            "drivers": spark.createDataFrame([(7,), (7,)], "driverId int"),
            "status": spark.createDataFrame([(1,)], "statusId int"),
            "results": spark.createDataFrame(RESULTS, "id int, raceId int, driverId int, statusId int")}


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_rows_are_held_until_all_their_ids_are_known(spark, tmp_path):
    store = Quarantine(spark, str(tmp_path / "store"))
    store.receive(1, _first_delivery(spark))
    assert _ids(store.accepted("results")) == [1, 6]
    held = {r.id: [tuple(m) for m in r.missing] for r in store.held("results").collect()}
    assert held == {2: [("driverId", 8)], 3: [("raceId", 2)], 4: [("raceId", 2), ("driverId", 8)],
                    5: [("raceId", 2), ("driverId", 9)]}

    second = {"races": spark.createDataFrame([(2,)], "raceId int"),
              "drivers": spark.createDataFrame([(8,)], "driverId int")}
    store.receive(2, second)
    store.receive(2, second)
    store.receive(1, _first_delivery(spark))
    assert _ids(store.accepted("results")) == [1, 2, 3, 4, 4, 6]
    assert _ids(store.held("results")) == [5]
    assert sorted(map(tuple, store.releases(2).collect())) == [
        ("results", "driverId", 8, 3, True, 3), ("results", "driverId", 9, 1, False, 0),
        ("results", "raceId", 2, 4, True, 3)]

    store.receive(3, {"results": spark.createDataFrame([(7, 1, 9)], "id int, raceId int, driverId int")})
    assert _ids(store.held("results")) == [5, 7]
    assert store.accepted("results").columns == ["id", "raceId", "driverId", "statusId"]


def test_empty_fact_table(spark, tmp_path):
    store = Quarantine(spark, str(tmp_path / "store"))
    first = _first_delivery(spark)
    store.receive(1, first | {"results": first["results"].limit(0)})
    store.receive(2, {})
    assert _ids(store.accepted("results")) == _ids(store.held("results")) == []
    assert store.releases(2).collect() == []


def test_rows_are_neither_shuffled_nor_sorted_to_find_their_missing_ids(spark, tmp_path, monkeypatch):
    plans, write = [], type(spark.range(0)).write.fget

    def watched(df):
        if "_accepted" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(watched))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")  # all tables are large beside this
    try:
        store = Quarantine(spark, str(tmp_path / "store"))
        store.receive(1, _first_delivery(spark))
        assert len(plans) == 1 and not re.search(r"Exchange hashpartitioning|Sort ", plans[0])
        # with more unknown ids than are broadcast, the result is the same
        monkeypatch.setattr(quarantine, "_BROADCAST_IDS", 0)
        many = Quarantine(spark, str(tmp_path / "many"))
        many.receive(1, _first_delivery(spark))
        assert "Exchange hashpartitioning" in plans[1] and "Sort " not in plans[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert multiset(store.held("results").collect()) == multiset(many.held("results").collect())
    assert _ids(store.accepted("results")) == _ids(many.accepted("results")) == [1, 6]


def test_a_fact_table_without_ids_is_accepted(spark, tmp_path):
    store = Quarantine(spark, str(tmp_path / "store"))
    store.receive(1, _first_delivery(spark) | {"notes": spark.createDataFrame([(1,), (None,)], "note int")})
    assert store.accepted("notes").count() == 2 and store.held("notes").isEmpty()


def test_a_delivery_that_stopped_is_taken_in_whole_when_repeated(spark, tmp_path, monkeypatch):
    store = Quarantine(spark, str(tmp_path / "store"))
    broken = _first_delivery(spark)
    broken["results"] = broken["results"].selectExpr("*", "raise_error('stopped') AS late")
    broken["lap_times"] = _first_delivery(spark)["results"]
    with pytest.raises(Exception, match="stopped"):
        store.receive(1, broken)
    store.receive(1, _first_delivery(spark))
    assert _ids(store.accepted("results")) == [1, 6]
    assert len(_ids(store.held("results"))) == 5


LAPS = "raceId int, driverId int, lap int, milliseconds bigint"
