"""Readers and writers: Parquet, CSV, JDBC, dataset splits, image and audio folders,
frame tables from values, and record exports.

File decoding that Spark lacks (PCM WAV) runs per file inside tasks with the standard
library; everything else is a Spark data source.
"""

from __future__ import annotations

import io
import math
import wave
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def frame_from_values(spark: SparkSession, data, schema: str | T.StructType | None = None,
                      orient: str = "rows") -> DataFrame:
    """From rows (tuples), a column dict ({name: values}) or a list of lists."""
    if isinstance(data, dict):
        names = list(data)
        rows = list(zip(*[data[n] for n in names]))
        return spark.createDataFrame(rows, schema or names)
    if orient == "columns":
        rows = list(zip(*data))
        return spark.createDataFrame(rows, schema or [f"column_{i}" for i in range(len(data))])
    return spark.createDataFrame(data, schema)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pdf)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
             date_format: str = "yyyy-MM-dd", columns: Sequence[str] | None = None) -> DataFrame:
    """CSV under a declared schema (no inference); ``columns`` projects early."""
    df = (spark.read.schema(schema).option("header", header).option("dateFormat", date_format)
          .option("mode", "PERMISSIVE").csv(path))
    return df.select(*columns) if columns else df


def sink_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    df.write.mode("errorifexists").option("header", True).option("dateFormat", date_format).csv(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A database table, read in ``partitions`` parallel ranges of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def store_dataset_splits(df: DataFrame, path: str, split: str = "split") -> None:
    """Store a labelled dataset partitioned by split, so one split reads only its files."""
    df.write.mode("errorifexists").partitionBy(split).parquet(path)


def split_sizes(df: DataFrame, split: str = "split") -> DataFrame:
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"))


def gen_range(spark: SparkSession, start: float, stop: float, step: float = 1.0) -> DataFrame:
    """start, start + step, ... below ``stop`` (end excluded), distributed."""
    n = max(0, math.ceil((stop - start) / step))
    return spark.range(n).select((F.lit(start) + F.col("id") * F.lit(step)).alias("value"))


def gen_linspace(spark: SparkSession, a: float, b: float, n: int) -> DataFrame:
    """n evenly spaced values from a to b, both ends included."""
    return spark.range(n).select((F.lit(a) + F.col("id") * F.lit((b - a) / max(n - 1, 1))).alias("value"))


def gen_date_range(spark: SparkSession, start: str, end: str, step: str = "1 day") -> DataFrame:
    """Timestamps from start to end inclusive by ``step`` (such as '1 day', '1 hour')."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
        F.expr(f"INTERVAL {step}"))).alias("ts"))


def seeded_uniform(key, seed: int = 42):
    """A uniform [0, 1) value from a hash of (seed, key): the same under any partitioning."""
    h = F.xxhash64(F.lit(seed), key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def seeded_normal(key, seed: int = 42):
    """A standard normal value from two hashed uniforms (Box-Muller)."""
    u1 = F.greatest(seeded_uniform(key, seed), F.lit(1e-300))
    u2 = seeded_uniform(key, seed + 1)
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def export_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object (keys in column order, NULLs written as null)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """A folder of images through Spark's image source, flattened to frame columns.

    ``image_id`` is a hash of the file path, so the rows feed the frame jobs directly.
    """
    img = spark.read.format("image").option("dropInvalid", True).load(path)
    return img.select(F.xxhash64(F.col("image.origin")).alias("image_id"),
                      F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                      F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
                      F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))


_AUDIO = T.StructType([T.StructField("origin", T.StringType()), T.StructField("sr", T.IntegerType()),
                       T.StructField("samples", T.ArrayType(T.FloatType()))])


def decode_wav(content: bytes) -> tuple[int, np.ndarray]:
    """Sampling rate and samples in [-1, 1], channels averaged, of a PCM recording."""
    with wave.open(io.BytesIO(content)) as w:
        sr, ch, width, n = w.getframerate(), w.getnchannels(), w.getsampwidth(), w.getnframes()
        raw = w.readframes(n)
    raw = raw[:len(raw) // (ch * width) * ch * width]
    if width == 1:
        x = (np.frombuffer(raw, np.uint8).astype(np.float64) - 128) / 128
    elif width == 3:  # the sample becomes the upper three bytes of a 32-bit one
        wide = np.zeros((len(raw) // 3, 4), np.uint8)
        wide[:, 1:] = np.frombuffer(raw, np.uint8)[:len(wide) * 3].reshape(-1, 3)
        x = wide.view("<i4").ravel().astype(np.float64) / float(2**31)
    else:
        dtype = {2: np.int16, 4: np.int32}[width]
        x = np.frombuffer(raw, dtype).astype(np.float64) / float(2 ** (8 * width - 1))
    return sr, x.reshape(-1, ch).mean(axis=1)


def scan_audio(spark: SparkSession, path: str, glob: str = "*.wav") -> DataFrame:
    """A folder of PCM WAV files as (origin, sr, mono samples), decoded inside tasks."""
    from sparkwrangle.session import ship_package
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for origin, content in zip(pdf["path"], pdf["content"]):
                sr, x = decode_wav(bytes(content))
                out.append({"origin": origin, "sr": sr, "samples": x.tolist()})
            yield pd.DataFrame(out, columns=["origin", "sr", "samples"])
    return files.select("path", "content").mapInPandas(run, _AUDIO)


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """A folder of .xlsx workbooks as (file_name, sheet, row_no, cells), parsed in tasks."""
    from sparkwrangle.session import ship_package
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    schema = "file_name string, sheet string, row_no long, cells array<string>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sparkwrangle.sources.workbooks import read_workbook
        for pdf in batches:
            rows = [{"file_name": p.rsplit("/", 1)[-1], "sheet": s, "row_no": r, "cells": cells}
                    for p, c in zip(pdf["path"], pdf["content"]) for s, r, cells in read_workbook(bytes(c))]
            yield pd.DataFrame(rows, columns=["file_name", "sheet", "row_no", "cells"])
    return files.select("path", "content").mapInPandas(run, schema)
