"""Scalar column functions against Python's own string, number and time rules."""

import datetime as pydt

import pytest
from pyspark.sql import functions as F

from sparkwrangle.functions import bits, datetime as dt
from sparkwrangle.functions.numbers import floor_div

# Made-up names for the test, with odd spacing, punctuation and digits.
NAMES = ["o'neil mc-donald a1b", "KIM  min-JUN ", "lee", "", "x", "ÉCOLE dé", None]


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {dtype}")


@pytest.mark.parametrize("v", [0, 1, 13, -5, 2 ** 40, -(2 ** 40)])
def test_bits(spark, v):
    r = spark.createDataFrame([(v,)], "v long").select(
        bits.binary_text(F.col("v")).alias("b"), bits.bit_not(F.col("v")).alias("n"),
        F.shiftleft("v", 2).alias("l"), F.shiftright("v", 1).alias("r")).first()
    assert (r.b, r.n, r.l, r.r) == (bin(v), ~v, v << 2, v >> 1)


def test_durations(spark):
    rows = [(pydt.datetime(2024, 12, 1, 10, 0, 0), pydt.datetime(2024, 12, 3, 12, 5, 7)),
            (pydt.datetime(2024, 12, 1, 10, 0, 0), pydt.datetime(2024, 12, 1, 9, 59, 59)),
            (pydt.datetime(2024, 12, 1, 0, 0, 0), pydt.datetime(2024, 12, 1, 0, 0, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    d = dt.seconds_between(F.col("a"), F.col("b"))
    days, secs = dt.split_days_seconds(d)
    got = df.select(days.alias("d"), secs.alias("s"), dt.hms_text(d).alias("t")).collect()
    for (a, b), r in zip(rows, got):
        delta = b - a
        assert (r.d, r.s) == (delta.days, delta.seconds)
        total = int(delta.total_seconds())
        want = None if total < 0 else f"{total // 3600:02d}:{total % 3600 // 60:02d}:{total % 60:02d}"
        assert r.t == want


def test_iso_calendar(spark):
    days = [pydt.datetime(2024, 12, 30, 1), pydt.datetime(2024, 12, 1, 23), pydt.datetime(2021, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = df.select(dt.iso_year(F.col("ts")).alias("y"), dt.iso_week(F.col("ts")).alias("w"),
                    dt.iso_weekday(F.col("ts")).alias("d"), dt.weekday0(F.col("ts")).alias("d0")).collect()
    for d, r in zip(days, got):
        y, w, wd = d.isocalendar()
        assert (r.y, r.w, r.d, r.d0) == (y, w, wd, d.weekday())


def test_floor_division(spark):
    df = spark.createDataFrame([(v,) for v in [1500, -1500, 999, -1000, 0]], "v long")
    got = [r.q for r in df.select(floor_div(F.col("v"), 1000).alias("q")).collect()]
    assert got == [v // 1000 for v in [1500, -1500, 999, -1000, 0]]


def test_parse_and_truncate(spark):
    df = _one_col(spark, ["20240430", "2024-04-30", None])
    got = [r.d for r in df.select(dt.parse_date(F.col("s")).alias("d")).collect()]
    assert got == [pydt.date(2024, 4, 30), None, None]
    ts = spark.createDataFrame([(pydt.datetime(2024, 12, 5, 10, 11, 12, 345),)], "t timestamp_ntz")
    r = ts.select(dt.truncate(F.col("t"), "second").alias("s"), dt.month_period(F.col("t")).alias("m"),
                  dt.make_datetime(2024, 12, 5, 10).alias("mk")).first()
    assert (r.s, r.m, r.mk) == (pydt.datetime(2024, 12, 5, 10, 11, 12), pydt.date(2024, 12, 1),
                                pydt.datetime(2024, 12, 5, 10))
