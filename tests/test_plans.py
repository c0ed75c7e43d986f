"""Physical plan checks: pushdown reaches the scan, tabular jobs stay in the JVM, and
per-group limits run before the shuffle."""

import re

import pytest

from sparkwrangle.plans import  fleets, reviews, trips


def _plan(df) -> str:
    """The formatted physical plan, as ``explain('formatted')`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_month_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(trips.daily_trip_stats_job(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed and "LessThan(tpep_pickup_datetime" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "tpep_pickup_datetime:timestamp_ntz,passenger_count:bigint,trip_distance:double"


def test_group_limits_run_before_the_shuffle(spark, sf001):
    for df in (trips.trip_zone_head_tail_job(spark, sf001), reviews.review_shuffle_sample_job(spark, sf001)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert limits and exchanges and max(limits) > min(exchanges)  # a partial limit sits below the exchange


def test_peak_load_reads_trips_once_and_joins_nothing(spark, sf001):
    plan = fleets.vendor_peak_load_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_interpolation_deals_its_rows_once_after_ranging_them(spark, sf001):
    plan = trips.trip_interpolate_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") <= 3  # of the rows, and twice of the table with a row per group and range
