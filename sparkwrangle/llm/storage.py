"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwrangle.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that several uses and lost executors don't repeat its work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
