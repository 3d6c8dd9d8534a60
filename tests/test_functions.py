"""Parsing and text helpers on hand-made odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlytics.functions import (
    before_first,
    decimal_label,
    first_parts,
    normalize_codes,
    parse_mdy_date,
    parse_mdy_timestamp,
    two_digit,
    week_start,
    weekday_label,
    year_month,
)
from playlytics.sources import MissingColumnsError
from playlytics.sources.tables import conform

DATES = [
    ("3/7/16", dt.date(2016, 3, 7)),
    ("03/07/16", dt.date(2016, 3, 7)),
    ("3/7/2016", dt.date(2016, 3, 7)),
    ("12/31/99", dt.date(2099, 12, 31)),
    ("2/29/16", dt.date(2016, 2, 29)),
    ("2/30/16", None),
    ("3/32/16", None),
    ("00/00/00", None),
    ("2016-03-07", None),
    ("NA", None),
    ("3/7/16\n", None),
    ("3/7/16 12:30\n", None),
    ("", None),
    (" 3/7/16", None),
    (None, None),
]

TIMESTAMPS = [
    ("3/7/16 9:05", dt.datetime(2016, 3, 7, 9, 5)),
    ("3/7/16 0:00", dt.datetime(2016, 3, 7, 0, 0)),
    ("3/7/2016 23:59", dt.datetime(2016, 3, 7, 23, 59)),
    ("3/7/16 24:00", None),
    ("3/7/16 9:60", None),
    ("3/7/16 9:5", None),
    ("3/32/16 25:61", None),
    ("3/7/16", None),
    ("2016-03-07 09:05", None),
    ("NA", None),
    ("3/7/16\n", None),
    ("3/7/16 12:30\n", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_mdy_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_mdy_date("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", TIMESTAMPS)
def test_parse_mdy_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_mdy_timestamp("s").alias("t")).first()
    assert row.t == expected


def test_timestamps_ignore_session_time_zone(spark):
    # 2:30 does not exist on 3/13/16 in US time zones with daylight saving.
    df = spark.createDataFrame([("3/13/16 2:30",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(parse_mdy_timestamp("s")).first()[0] == dt.datetime(2016, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 6),), (dt.date(2016, 3, 7),), (None,)], "d date")
    rows = df.select(
        year_month("d").alias("m"), week_start("d").alias("w"), weekday_label("d").alias("wd"),
        two_digit(F.dayofmonth("d")).alias("day"),
    ).collect()
    assert [(r.m, r.w, r.wd, r.day) for r in rows] == [
        ("2016-03", dt.date(2016, 2, 29), "Sun", "06"),
        ("2016-03", dt.date(2016, 3, 7), "Mon", "07"),
        (None, None, None, None),
    ]


def test_first_parts(spark):
    names = ["iap_2_gems_3", "value_pack", "", "IAP_2_GEMS_3", " iap_1_gems_1", "a_b_c_d_e", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(first_parts("s", "_", 3)).collect()]
    assert got == ["iap_2_gems", "value_pack_", "__", "IAP_2_GEMS", " iap_1_gems", "a_b_c", None]


def test_decimal_label(spark):
    df = spark.createDataFrame([(0.0,), (15.5,), (3.0,), (12.3456789,), (2.0000004,), (7.0000005,)], "x double")
    got = [r[0] for r in df.select(decimal_label("x")).collect()]
    assert got == ["0", "15.5", "3", "12.345679", "2", "7.000001"]


def test_normalize_codes_and_families(spark):
    rows = [(None, "iPhone7,2"), ("", "x86_64"), ("_C", "iPad4,1"), ("15", "iPhone"), ("us", "a,b,c"), (" US", "")]
    df = spark.createDataFrame(rows, "country string, hw string")
    got = df.select(normalize_codes("country", ["_C", "_P", "_U", "15"]), before_first("hw", ",")).collect()
    assert [tuple(r) for r in got] == [
        ("NA", "iPhone7"), ("NA", "x86_64"), ("NA", "iPad4"), ("NA", "iPhone"), ("us", "a"), (" US", ""),
    ]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("3/7/16 9:05", "3/7/16")], "ts string, date string")
    with pytest.raises(MissingColumnsError):
        conform(df, "sessions")


def test_optional_columns_are_filled(spark):
    df = spark.createDataFrame([("A", "3/7/16 9:05", "3/7/16")], "udid string, ts string, date string")
    out = conform(df, "sessions")
    assert out.columns == ["udid", "ts", "date", "session_num", "last_session_termination_type"]
    assert out.first().session_num is None


def test_times_are_read_by_a_cast_not_a_slow_pattern(spark):
    df = spark.createDataFrame([("3/7/16 9:05", "3/7/16")], "ts string, date string")
    plan = df.select(parse_mdy_timestamp("ts"), parse_mdy_date("date"))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower()
