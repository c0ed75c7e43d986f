"""Streams over files that arrive in two waves, with a stop and restart in between."""

import datetime as dt

import numpy as np
import pytest

from sparkwrangle.plans.frames import rotate_retime
from sparkwrangle.plans.trips import daily_trip_stats
from sparkwrangle.sources.tables import SCHEMAS
from sparkwrangle.streaming.frames import read_rotated, start_rotate_stream
from sparkwrangle.streaming.trip_stats import read_daily_stats, start_daily_stats


def _trip(i, day, hour, pax, dist):
    ts = dt.datetime(2024, 12, day, hour)
    return (i, 1, ts, ts + dt.timedelta(minutes=9), pax, dist, 1, "N", 132, 4, 1, 5.0, 1.0, 7.0)


@pytest.fixture
def folders(tmp_path):
    return {k: str(tmp_path / k) for k in ("source", "table", "checkpoint", "out")}


def test_daily_stats_stream_survives_restart_and_late_rows(spark, folders):
    schema = SCHEMAS["taxi_trips"]
    wave1 = [_trip(1, 3, 8, 2, 1.5), _trip(2, 3, 9, None, 2.0), _trip(3, 5, 7, 1, None),
             _trip(4, 1, 0, 4, 3.0)]
    wave2 = [_trip(5, 3, 23, 3, 0.5), _trip(6, 1, 1, 1, 1.0),  # late rows for days already seen
             _trip(7, 31, 23, 2, 2.5), _trip(1, 3, 8, 2, 1.5)]  # and a re-sent copy
    outside = [(8, 1, dt.datetime(2025, 1, 1, 0, 5), dt.datetime(2025, 1, 1, 0, 9), 9, 9.0, 1, "N",
                1, 1, 1, 1.0, 0.0, 1.0)]
    spark.createDataFrame(wave1, schema).write.parquet(folders["source"], mode="append")
    start_daily_stats(spark, folders["source"], folders["table"], folders["checkpoint"]).awaitTermination()
    spark.createDataFrame(wave2 + outside, schema).write.parquet(folders["source"], mode="append")
    start_daily_stats(spark, folders["source"], folders["table"], folders["checkpoint"]).awaitTermination()
    got = sorted(tuple(r) for r in read_daily_stats(spark, folders["table"]).collect())
    everything = spark.createDataFrame(wave1 + wave2 + outside, schema)
    want = sorted(tuple(r) for r in daily_trip_stats(everything).collect())
    assert [(g[0], g[1]) for g in got] == [(w[0], w[1]) for w in want]
    for g, w in zip(got, want):
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[2:], w[2:]))


def test_daily_stats_state_does_not_grow_with_shuffle_partitions(spark, folders):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.createDataFrame([_trip(1, 3, 8, 2, 1.5)], SCHEMAS["taxi_trips"]).write.parquet(folders["source"])
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = start_daily_stats(spark, folders["source"], folders["table"], folders["checkpoint"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] <= 4
    assert read_daily_stats(spark, folders["table"]).count() == 1


def test_frame_stream_equals_batch(spark, folders):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(6):
        img = rng.integers(0, 256, size=(4, 5, 3), dtype=np.uint8)
        rows.append((i, 0, i, 12.0, f"v/{i}", 4, 5, 3, 16, img.tobytes(), []))
    rows.append((9, 0, 9, 12.0, "v/9", -1, -1, -1, -1, None, None))  # an unreadable frame
    schema = SCHEMAS["frame_images"]
    spark.createDataFrame(rows[:3], schema).write.parquet(folders["source"], mode="append")
    start_rotate_stream(spark, folders["source"], folders["out"], folders["checkpoint"]).awaitTermination()
    spark.createDataFrame(rows[3:], schema).write.parquet(folders["source"], mode="append")
    start_rotate_stream(spark, folders["source"], folders["out"], folders["checkpoint"]).awaitTermination()
    got = sorted(tuple(r) for r in read_rotated(spark, folders["out"]).collect())
    want = sorted(tuple(r) for r in rotate_retime(spark.createDataFrame(rows, schema)).collect())
    assert got == want and len(got) == 7
