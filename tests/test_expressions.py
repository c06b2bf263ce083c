"""Column expressions: names, start times, points and lap-time texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.expressions import (
    decimal_value,
    full_name,
    is_lap_time,
    lap_time_ms,
    position_score,
    race_timestamp,
    whole_number,
    win_flag,
)


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", "Silva"), (None, "Silva")], "f string, s string")
    got = [r[0] for r in df.select(full_name("f", "s")).collect()]
    assert got == [None, "Ana Silva", None]


def test_race_timestamp_parses_in_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame(
        [("2021-03-28", "15:00:00"), ("2021-03-28", "n/a"), ("2021-03-28", None), ("2021-03-28", "\\N"),
         ("2021-3-28", "15:00:00"), ("2021-03-28", "15:00")],
        "d string, t string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_timestamp(race_timestamp("d", "t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2021, 3, 28, 15, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, None, None, None, None, None]


def test_points_keep_whole_numbers_only(spark):
    df = spark.createDataFrame([("4",), ("0.5",), ("2.0",), ("12.5",), ("-3",), ("+7",), (None,), ("x",)], "p string")
    rows = df.select(whole_number("p").alias("w"), decimal_value("p").alias("d")).collect()
    assert [r.w for r in rows] == [4, None, None, None, -3, 7, None, None]
    assert [r.d for r in rows] == [4.0, 0.5, 2.0, 12.5, -3.0, 7.0, None, None]


def test_lap_times_parse_only_the_exact_form(spark):
    df = spark.createDataFrame(
        [("1:23.456",), ("61:02.001",), ("\\N",), (None,), ("1:2.345",), ("q1",), ("1:23.45",)], "t string"
    )
    rows = df.select(lap_time_ms("t").alias("ms"), is_lap_time("t").alias("ok")).collect()
    assert [r.ms for r in rows] == [83456, 3662001, None, None, None, None, None]
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False]


def test_position_score_and_win_flag(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (None,)], "position int")
    rows = df.select(position_score("position").alias("s"), win_flag("position").alias("w")).collect()
    assert [r.s for r in rows] == [10, 1, 0, None]
    assert [r.w for r in rows] == [True, None, None, None]
