"""Aggregations: global and grouped statistics, counts, firsts and lasts, modes, summaries.

All are partial (map-side) aggregates unless noted; collected lists hold whole groups
only where the list itself is the requested result.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.operators import ordering
from sparkwrangle.operators.missing import melt_values

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def agg_global(df: DataFrame, column: str) -> DataFrame:
    """mean, sum, max, min, median (exact) and sample std of one column, NULLs skipped."""
    c = F.col(column)
    return df.agg(F.avg(c).alias("mean"), F.sum(c).alias("sum"), F.max(c).alias("max"),
                  F.min(c).alias("min"), F.median(c).alias("median"), F.stddev_samp(c).alias("std"))


def table_shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns); counting rows runs a job."""
    return df.count(), len(df.columns)


def group_agg(df: DataFrame, keys: Sequence, **named: Column) -> DataFrame:
    """group_by(keys).agg(name=expression, ...)."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in named.items()])


def group_all_columns(df: DataFrame, keys: Sequence[str], fn: Callable[[str], Column]) -> DataFrame:
    """One aggregate over every numeric non-key column, such as ``F.avg``."""
    cols = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, _NUMERIC)]
    return df.groupBy(*keys).agg(*[fn(c).alias(c) for c in cols])


def group_size(df: DataFrame, keys: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows per group; by default groups with a NULL key are dropped."""
    if dropna:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))


def group_count_len(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """count (non-NULL values) and len (rows) per group."""
    return df.groupBy(*keys).agg(F.count(column).alias("count"), F.count(F.lit(1)).alias("len"))


def count_distinct(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Distinct values without and with NULL counted as one value."""
    c = F.col(column)
    return df.groupBy(*keys).agg(
        F.count_distinct(c).alias("n_unique"),
        (F.count_distinct(c) + F.max(c.isNull().cast("long"))).alias("n_unique_with_null"))


def distinct_in_order(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Distinct values in order of first appearance (``seen_order`` from 0)."""
    firsts = df.groupBy(column).agg(F.min(F.struct(*order_by)).alias("_f"))
    firsts = firsts.select(column, *[F.col(f"_f.{c}").alias(f"_o{i}") for i, c in enumerate(order_by)])
    placed = ordering.with_positions(firsts, [], [f"_o{i}" for i in range(len(order_by))], "seen_order")
    return placed.select(column, "seen_order")


def group_quantile(df: DataFrame, keys: Sequence[str], column: str, q: float,
                   method: str = "nearest") -> DataFrame:
    """Exact per-group quantile: ``nearest`` rank (a value that occurs) or ``linear``."""
    return ordering.exact_quantiles(df, keys, column, [q], method).drop("q")


def group_first_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     columns: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) row of each group in ``order_by`` order."""
    pick = F.max_by if last else F.min_by
    row = F.struct(*columns)
    order = F.struct(*order_by)
    return df.groupBy(*keys).agg(pick(row, order).alias("_r")).select(*keys, "_r.*")


def group_std_var(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.stddev_samp(column).alias("std"), F.var_samp(column).alias("var"))


def group_product(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.product(column).alias("product"))


def group_implode(df: DataFrame, keys: Sequence[str], column: str, order_by: Sequence[str]) -> DataFrame:
    """Per group, the values in ``order_by`` order (NULLs kept) as one list."""
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_by], F.col(column).alias("_v"))))
    return df.groupBy(*keys).agg(F.transform(packed, lambda s: s["_v"]).alias(column))


def group_arg_extreme(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str) -> DataFrame:
    """Positions (in ``order_by`` order) of the largest and smallest value; earliest wins.

    A position is the count of group rows ordered before the winning row, so this is two
    partial aggregations and joins with one row per group, with no numbering.
    """
    key = F.struct(*order_by)
    ext = df.groupBy(*keys).agg(F.max(column).alias("_hi"), F.min(column).alias("_lo"))
    win = ordering.join_keys(df, ext, keys, "inner").groupBy(*keys).agg(
        F.min(F.when(F.col(column) == F.col("_hi"), key)).alias("_kmax"),
        F.min(F.when(F.col(column) == F.col("_lo"), key)).alias("_kmin"))
    return ordering.join_keys(df, win, keys, "inner").groupBy(*keys).agg(
        F.count_if(key < F.col("_kmax")).alias("arg_max"), F.count_if(key < F.col("_kmin")).alias("arg_min"))


def nan_extremes(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """max/min skipping NaN and their NaN-propagating forms; NULLs always skipped."""
    v = F.col(column)
    num = F.when(~F.isnan(v), v)
    nan = F.bool_or(F.isnan(v))
    return df.groupBy(*keys).agg(
        F.max(num).alias("max"), F.min(num).alias("min"),
        F.when(nan, F.lit(float("nan"))).otherwise(F.max(num)).alias("nan_max"),
        F.when(nan, F.lit(float("nan"))).otherwise(F.min(num)).alias("nan_min"))


def mode_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every most frequent value per column, ascending: (column, mode_rank, value, freq).

    Numeric columns are compared as doubles, anything else as text.
    """
    numeric = all(isinstance(df.schema[c].dataType, _NUMERIC) for c in columns)
    common = "double" if numeric else "string"
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(common).alias("value"))
                                         for c in columns])).alias("_c")).select("_c.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("freq"))
    top = counts.withColumn("_top", F.max("freq").over(Window.partitionBy("column"))).where(
        F.col("freq") == F.col("_top"))
    return top.withColumn("mode_rank", F.row_number().over(
        Window.partitionBy("column").orderBy("value")) - 1).drop("_top")


def describe(df: DataFrame, columns: Sequence[str], decimals: int = 1) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max per column, rounded half to even.

    The columns are unpivoted once so one pass computes every column's statistics.
    """
    columns = list(columns)
    long = melt_values(df, [], columns, cast="double").where(F.col("value").isNotNull())
    basic = long.groupBy("variable").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = ordering.exact_quantiles(long, ["variable"], "value", [0.25, 0.5, 0.75])
    quart = qs.groupBy("variable").agg(*[
        F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
        for q, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%"))])
    stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    wide = basic.join(quart, "variable", "left")
    stat_long = wide.unpivot(["variable"], stats, "stat", "v")
    return (stat_long.groupBy("stat").pivot("variable", columns)
            .agg(F.first(F.bround("v", decimals)))
            .select("stat", *[F.col(c).cast("double") for c in columns]))
