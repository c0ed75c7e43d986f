"""Write-once table runs with commit markers.

Each write puts its rows into a new folder ``<table>/run=<id>`` (optionally partitioned)
and only afterwards adds an empty marker ``<table>/_committed/<part>/<id>`` for every
part it replaces. Readers take, per part, the committed run with the greatest id.
Nothing is deleted or renamed: a rerun publishes a newer run, and a run that failed
before its markers is never visible. Ids start with a time stamp, so later runs sort
later.
"""

from __future__ import annotations

import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = "_committed"


def new_run_id(prefix: str = "") -> str:
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def run_path(table: str, run_id: str) -> str:
    return f"{table}/run={run_id}"


def write_run(df: DataFrame, table: str, run_id: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` into the new folder of ``run_id`` (never over existing files)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run_path(table, run_id))
    return run_path(table, run_id)


def commit(spark: SparkSession, table: str, part: str, run_id: str) -> None:
    """Publish ``run_id`` as the newest version of ``part`` (an empty marker file)."""
    fs, p = _fs(spark, f"{table}/{MARKERS}/{part}/{run_id}")
    fs.create(p, True).close()


def committed_parts(spark: SparkSession, table: str) -> list[str]:
    return sorted(_list(spark, f"{table}/{MARKERS}"))


def latest_run(spark: SparkSession, table: str, part: str) -> str | None:
    runs = sorted(_list(spark, f"{table}/{MARKERS}/{part}"))
    return runs[-1] if runs else None


def committed_runs(spark: SparkSession, table: str, part: str) -> list[str]:
    return sorted(_list(spark, f"{table}/{MARKERS}/{part}"))


def read_parts(spark: SparkSession, table: str, schema: T.StructType,
               parts: Sequence[str] | None = None, sub_path=lambda part: "") -> DataFrame:
    """Union of the newest committed run of each part (all parts, or ``parts``).

    ``sub_path(part)`` names where the part lives inside its run folder (for runs
    written partitioned by the part column).
    """
    chosen = list(parts) if parts is not None else committed_parts(spark, table)
    paths = []
    for part in chosen:
        run = latest_run(spark, table, part)
        if run is not None:
            paths.append(run_path(table, run) + sub_path(part))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_all_runs(spark: SparkSession, table: str, part: str, schema: T.StructType,
                  run_col: str = "_run") -> DataFrame:
    """Every committed run of ``part`` in one scan, with each row's run id in ``run_col``
    (for newest-row-wins reads)."""
    runs = committed_runs(spark, table, part)
    if not runs:
        return spark.createDataFrame([], schema).withColumn(run_col, F.lit(None).cast("string"))
    paths = [run_path(table, r) for r in runs]
    return spark.read.schema(schema).parquet(*paths).withColumn(
        run_col, F.regexp_extract(F.col("_metadata.file_path"), r"run=([^/]+)/", 1))
