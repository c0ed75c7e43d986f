"""Results that must not depend on session time zone, file layout or unusual values."""

import datetime as dt
import io
import re
import wave
import zipfile

import pytest
from pyspark.sql import functions as F

from sparkwrangle.functions import datetime as when
from sparkwrangle.operators import ordering
from sparkwrangle.plans import  samples
from sparkwrangle.sources.io import decode_wav
from sparkwrangle.sources.workbooks import read_workbook, workbook_bytes


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_naive_times_across_a_clock_change(new_york):
    df = new_york.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:00:00' a, TIMESTAMP_NTZ'2024-03-10 02:30:45.25' b, '2024-03-10 02:30:00' t")
    r = df.select(when.seconds_between(F.col("a"), F.col("b")).alias("s"), when.parse_timestamp(F.col("t")).alias("p"),
                  when.parse_timestamp(F.lit("no time")).alias("n"),
                  *[when.truncate(F.col("b"), u).alias(u) for u in ("second", "minute", "hour", "day", "month")]).first()
    assert r.s == 5445 and r.p == dt.datetime(2024, 3, 10, 2, 30) and r.n is None
    assert [r.second, r.minute, r.hour, r.day, r.month] == [
        dt.datetime(2024, 3, 10, 2, 30, 45), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2),
        dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 1)]


def test_positions_of_naive_times_in_a_split_group(new_york):
    df = new_york.createDataFrame([(i, dt.datetime(2024, 3, 10, 0, 30) + dt.timedelta(minutes=7 * i)) for i in range(60)],
                                  "id long, at timestamp_ntz")
    bucketed = ordering.in_ranges(df, [], ["at"], 12)
    rows = sorted(bucketed.collect(), key=lambda r: r.at)
    assert [r._bucket for r in rows] == sorted(r._bucket for r in rows) and len({r._bucket for r in rows}) > 5


def test_saved_model_predicts_the_same_from_many_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/model_samples.parquet").repartition(40).write.parquet(f"{tmp_path}/model_samples.parquet")
    got = samples.model_round_trip_job(spark, str(tmp_path))
    assert got.count() > 0
    assert got.where("probability_before != probability_after or prediction_before != prediction_after").count() == 0


def test_24_bit_recordings():
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1), w.setsampwidth(3), w.setframerate(8000)
        w.writeframes(b"".join(v.to_bytes(3, "little", signed=True) for v in (0, 2**22, -(2**23))))
    assert decode_wav(buf.getvalue())[1].tolist() == [0, 0.5, -1]


def test_a_formatted_empty_cell_keeps_its_neighbours():
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes([("s", [["a", "b", "c"]])]))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(r'<c r="B1".*?</c>', '<c r="B1" s="3"/>', old.read(name).decode(), flags=re.S))
    assert list(read_workbook(out.getvalue())) == [("s", 0, ["a", None, "c"])]
