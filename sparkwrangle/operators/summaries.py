"""The numbers behind charts: histograms, densities, normal fits, box plots, shares, stacks."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.functions.strings import percent_label
from sparkwrangle.operators.ordering import exact_quantiles


def _edge(i: Column, lo: float, hi: float, n: int) -> Column:
    return F.lit(float(lo)) + (i * F.lit(float(hi - lo))) / F.lit(n)


def bin_number(x: Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bin 1..n with edge(b-1) <= x < edge(b), ``hi`` in bin n; NULL outside."""
    guess = F.floor((x - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(n)) + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(n))
    adjusted = (F.when(x < _edge(guess - 1, lo, hi, n), guess - 1)
                .when((x >= _edge(guess, lo, hi, n)) & (guess < n), guess + 1)
                .otherwise(guess))
    return F.when((x >= F.lit(float(lo))) & (x <= F.lit(float(hi))), adjusted.cast("int"))


def histogram(df: DataFrame, value: str, bins: int = 10, lo: float = 0.0, hi: float = 20.0,
              group: str | None = None) -> DataFrame:
    """Counts per equal-width bin (all bins present, empty ones 0), optionally per group.

    Output: [group], bin, bin_lo, bin_hi, trips.
    """
    keys = [group] if group else []
    binned = df.select(*keys, bin_number(F.col(value), lo, hi, bins).alias("bin")) \
               .where(F.col("bin").isNotNull())
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("trips"))
    if group:
        frame = df.select(group).distinct()
    else:
        frame = df.sparkSession.range(1).select()
    grid = frame.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    if group:  # NULL is a group of its own, so match keys null-safely
        cond = grid[group].eqNullSafe(counts[group]) & (grid["bin"] == counts["bin"])
        joined = grid.join(counts, cond, "left").select(
            grid[group], grid["bin"], counts["trips"])
    else:
        joined = grid.join(counts, ["bin"], "left")
    out = joined.select(
        *keys, "bin",
        _edge(F.col("bin") - 1, lo, hi, bins).alias("bin_lo"),
        _edge(F.col("bin"), lo, hi, bins).alias("bin_hi"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"))
    return out


def histogram_density(hist: DataFrame, lo: float, hi: float, bins: int) -> DataFrame:
    """density = count / (N * width); cumulative share ending at 1. NULL when N = 0."""
    width = (hi - lo) / bins
    total = F.sum("trips").over(Window.partitionBy())
    running = F.sum("trips").over(Window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    # The bin table has exactly ``bins`` rows, so these windows are tiny.
    return hist.select(
        "bin", "trips",
        F.try_divide(F.col("trips"), total * F.lit(width)).alias("density"),
        F.try_divide(running, total.cast("double")).alias("cumulative"))


def stacked_base(df: DataFrame, stack_key: str, series_order: Column, value: str,
                 out: str = "stacked_below") -> DataFrame:
    """Sum of ``value`` over earlier series in the same stack (0 for the first)."""
    w = Window.partitionBy(stack_key).orderBy(series_order).rowsBetween(
        Window.unboundedPreceding, -1)
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))


def normal_fit(df: DataFrame, value: str, points: int = 50) -> DataFrame:
    """Normal density from the mean and sample std, on ``points`` even steps min..max."""
    stats = df.agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("s"),
                   F.min(value).cast("double").alias("lo"),
                   F.max(value).cast("double").alias("hi"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    dens = F.exp(-F.pow(F.col("x") - F.col("m"), 2) / (2 * F.pow(F.col("s"), 2))) / (
        F.col("s") * F.lit(math.sqrt(2 * math.pi)))
    return grid.withColumn("x", x).select(
        F.col("point").cast("int"), "x", dens.alias("density"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group over non-NULL values: n, q1, median, q3, mean, fences and whiskers."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    qs = exact_quantiles(vals, keys, "_v", [0.25, 0.5, 0.75])
    wide = qs.groupBy(*keys).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("q3"))
    fences = (wide.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
              .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")))
    per_group = vals.join(fences.select(*keys, "lower_fence", "upper_fence"), keys, "inner") \
        .groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"),
            F.min(F.when(F.col("_v") >= F.col("lower_fence"), F.col("_v"))).alias("whisker_lo"),
            F.max(F.when(F.col("_v") <= F.col("upper_fence"), F.col("_v"))).alias("whisker_hi"))
    return fences.join(per_group, keys, "inner").select(
        *keys, "n", "q1", "median", "q3", "mean", "lower_fence", "upper_fence",
        F.col("whisker_lo").cast("double"), F.col("whisker_hi").cast("double"))


def box_outliers(df: DataFrame, fences: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows strictly outside their group's fences, with side 'low' or 'high'."""
    keys = list(keys)
    joined = df.join(fences.select(*keys, "lower_fence", "upper_fence"), keys, "inner")
    side = (F.when(F.col(value) < F.col("lower_fence"), F.lit("low"))
            .when(F.col(value) > F.col("upper_fence"), F.lit("high")))
    return joined.withColumn("side", side).where(F.col("side").isNotNull()) \
                 .drop("lower_fence", "upper_fence")


def category_share(df: DataFrame, category: str, count_name: str = "rows",
                   label_below: float = 10.0) -> DataFrame:
    """Rows per category, percent of all rows (one decimal, halves to even) and a label."""
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias(count_name))
    total = df.select(F.count(F.lit(1))).scalar()
    percent = F.bround(F.lit(100.0) * F.col(count_name) / total, 1)
    return counts.withColumn("percent", percent) \
                 .withColumn("label", percent_label(F.col("percent"), label_below))
