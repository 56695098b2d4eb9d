"""Cleaning rules on small hand-written rows, including odd values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from paddock.functions.cleaning import (
    combine_date_time,
    marker_to_default,
    marker_to_null,
    narrow_long_columns,
    parse_date,
    replace_text,
    try_cast,
)
from paddock.plans.silver import clean, clean_pit_stops

M = "\\N"


def _one(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_cast_gives_null_for_bad_text(spark):
    df = _one(spark, ["10", M, "abc", None])
    got = [r[0] for r in df.select(try_cast("v", "double")).collect()]
    assert got == [10.0, None, None, None]


def test_replace_text_turns_marker_into_empty(spark):
    df = _one(spark, ["1:26.572", M, None, f"x{M}y"])
    got = [r[0] for r in df.select(replace_text("v", M, "")).collect()]
    assert got == ["1:26.572", "", None, "xy"]


def test_marker_to_null_touches_only_the_marker(spark):
    df = _one(spark, ["44", M, None, f" {M}", "n"])
    got = [r[0] for r in df.select(marker_to_null("v")).collect()]
    assert got == ["44", None, None, f" {M}", "n"]


def test_marker_to_default(spark):
    df = _one(spark, ["3", M, None, "x", "3000000000"])
    got = [r[0] for r in df.select(marker_to_default("v", "int")).collect()]
    assert got == [3, 0, None, None, None]


def test_parse_date(spark):
    df = _one(spark, ["2021-03-26", M, "2021-13-01", None])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [datetime.date(2021, 3, 26), None, None, None]


def test_combine_date_time(spark):
    rows = [("2021-03-28", "15:00:00"), ("2021-03-28", M), ("2021-03-28", None),
            (None, "15:00:00"), ("2021-03-28", "25:61:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(combine_date_time(parse_date("d"), F.col("t"))).collect()]
    assert got == [datetime.datetime(2021, 3, 28, 15, 0), datetime.datetime(2021, 3, 28),
                   None, None, None]


def test_narrow_long_columns_keeps_exempt_by_name(spark):
    df = spark.createDataFrame([(1, 3000000000), (2, 5)], "a bigint, milliseconds bigint")
    out = narrow_long_columns(df, keep=["milliseconds"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "bigint"]
    assert out.collect()[0][1] == 3000000000


def test_lap_times_keep_long_milliseconds(spark):
    raw = spark.createDataFrame([(1, 1, 1, 1, "50:00.000", 3000000000)],
                                "raceId bigint, driverId bigint, lap int, position int, "
                                "time string, milliseconds bigint")
    out = clean("lap_times", raw)
    assert out.schema["milliseconds"].dataType.simpleString() == "bigint"
    assert out.collect()[0]["milliseconds"] == 3000000000


def test_pit_stops_time_and_duration(spark):
    races = spark.createDataFrame([(1, datetime.date(2011, 3, 27))], "raceId int, date date")
    raw = spark.createDataFrame(
        [(1, 7, 1, 10, "17:05:23", "26.898", 26898),
         (1, 7, 2, 30, M, "16:44.718", 1004718),
         (99, 7, 1, 12, "17:05:23", "22.1", 22100)],
        "raceId bigint, driverId bigint, stop int, lap int, time string, duration string, "
        "milliseconds bigint")
    out = {(r.raceId, r.stop): r for r in clean_pit_stops(raw, races).collect()}
    assert out[(1, 1)].time == "2011-03-27 17:05:23"
    assert out[(1, 1)].duration == 26.898
    assert out[(1, 2)].time == "2011-03-27 00:00:00"
    assert out[(1, 2)].duration is None
    assert out[(1, 2)].milliseconds == 1004718
    assert out[(99, 1)].time is None


def test_pit_stop_lookup_never_multiplies_stops(spark):
    races = spark.createDataFrame(
        [(1, datetime.date(2011, 3, 27), 1), (1, datetime.date(2011, 3, 28), 2)],
        "raceId int, date date, _load_id bigint")
    raw = spark.createDataFrame([(1, 7, 1, 10, "17:05:23", "26.898", 26898)],
                                "raceId bigint, driverId bigint, stop int, lap int, time string, "
                                "duration string, milliseconds bigint")
    rows = clean_pit_stops(raw, races).collect()
    assert len(rows) == 1 and rows[0].time == "2011-03-28 17:05:23"


def test_results_markers_become_zero(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, 1, M, 3, M, "R", 9, 0.0, 10, M, M, M, M, M, M, 5)],
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number string, "
        "grid int, position string, positionText string, positionOrder int, points double, "
        "laps int, time string, milliseconds string, fastestLap string, rank string, "
        "fastestLapTime string, fastestLapSpeed string, statusId bigint")
    r = clean("results", raw).collect()[0]
    assert (r.number, r.position, r.milliseconds, r.fastestLap, r.rank, r.fastestLapSpeed) == \
        (0, 0, 0, 0, 0, 0.0)
    assert r.time == M and r.fastestLapTime == M


def test_sprint_results_rename_id(spark):
    raw = spark.createDataFrame(
        [(7, 1, 1, 1, "3", 2, "1", "1", 1, 8, 20, "1:00:00", "3600000", "4", "1:20.000", 1)],
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number string, "
        "grid int, position string, positionText string, positionOrder int, points int, "
        "laps int, time string, milliseconds string, fastestLap string, fastestLapTime string, "
        "statusId bigint")
    out = clean("sprint_results", raw)
    assert out.columns[0] == "sprintResultsId" and out.collect()[0][0] == 7


def test_text_is_never_trimmed(spark):
    raw = spark.createDataFrame([(1, "ref", M, "ABC", "  Ann ", "SMITH ", None, "x", "u")],
                                "driverId bigint, driverRef string, number string, code string, "
                                "forename string, surname string, dob date, nationality string, "
                                "url string")
    r = clean("drivers", raw).collect()[0]
    assert (r.number, r.code, r.forename, r.surname) == (None, "ABC", "  Ann ", "SMITH ")
