"""Results that must not depend on the session, the file layout or odd cells."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from paddock.functions.cleaning import combine_date_time, marker_to_default, marker_to_null, parse_date
from paddock.plans import analytics
from paddock.plans.silver import clean, clean_pit_stops
from paddock.plans.warehouse import Warehouse
from paddock.streaming.change_feed import keep_gold_current


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_in_any_session_zone(spark, zone):
    df = spark.createDataFrame([("2021-03-14", "02:30:00"), ("2021-07-01", r"\N"), ("2021-07-01", "25:00:00")],
                               "d string, t string")
    seconds = [r[0] for r in df.select(F.unix_timestamp(combine_date_time(parse_date("d"), "t"))).collect()]
    utc = datetime.timezone.utc
    assert seconds == [datetime.datetime(2021, 3, 14, 2, 30, tzinfo=utc).timestamp(),
                       datetime.datetime(2021, 7, 1, tzinfo=utc).timestamp(), None]
    stops = spark.createDataFrame([(1, 2, 1, 3, "14:05:06", "26.898", 26898), (1, 2, 2, 9, "late", "12d", 5)],
                                  "raceId long, driverId long, stop int, lap int, time string, "
                                  "duration string, milliseconds long")
    races = spark.sql("SELECT 1 AS raceId, DATE'2021-03-14' AS date")
    rows = {r.stop: (r.time, r.duration) for r in clean_pit_stops(stops, races).collect()}
    assert rows == {1: ("2021-03-14 14:05:06", 26.898), 2: (None, None)}


def test_markers_on_numeric_columns_and_numbers_in_text(spark):
    df = spark.createDataFrame([(5, "12d"), (None, "NaN"), (7, "1e2")], "n int, t string")
    rows = df.select(marker_to_null("n"), marker_to_default("n", "int"), marker_to_default("t", "double"))
    assert [tuple(r) for r in rows.collect()] == [(5, 5, None), (None, None, None), (7, 7, 100.0)]
    raw = spark.createDataFrame([(1, "r", "n", "l", "c", 1.0, 2.0, "0x1p3", "u")],
                                "circuitId long, circuitRef string, name string, location string, "
                                "country string, lat double, lng double, alt string, url string")
    assert clean("circuits", raw).first().alt is None


def test_copies_count_once(spark):
    result = (1, 9, 5, 2)
    results = spark.createDataFrame([result, result, (2, 9, 4, 4)],
                                    "resultId int, driverId int, grid int, position int")
    drivers = spark.createDataFrame([(9, "A", "B")], "driverId int, forename string, surname string")
    row = analytics.places_gained(results, drivers).first()
    assert (row.results, row.total_gain, row.mean_gain) == (2, 3, 1.5)
    stops = spark.createDataFrame([(1, 9, 1, 10), (1, 9, 1, 10), (1, 9, 2, 40)],
                                  "raceId int, driverId int, stop int, milliseconds long")
    row = analytics.pit_stop_summary_per_race(stops).first()
    assert (row.stops, row.mean_milliseconds) == (2, 25.0)


def test_gold_equals_silver_by_promotion_and_stream(spark, tmp_path):
    names = {"silver": "silver_mixed", "gold": "gold_mixed"}
    wh = Warehouse(spark, str(tmp_path / "one"), **{f"{k}_db": v for k, v in names.items()})
    for last in (1, 2, 3):
        wh.load_silver("seasons", spark.createDataFrame([(1950 + i, "u") for i in range(last)],
                                                        "year long, url string"))
        if last != 2:
            wh.promote("seasons")
        gold = keep_gold_current(wh, "seasons", str(tmp_path / "checkpoint"))
        assert gold.count() == wh.read("silver", "seasons").count() == last
    with pytest.raises(ValueError, match="belongs to the warehouse"):
        Warehouse(spark, str(tmp_path / "two"), **{f"{k}_db": v for k, v in names.items()}).ensure_table(
            "silver", "seasons")
