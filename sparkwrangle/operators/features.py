"""Array-valued features and model metrics: reshape, outer operations, argmax, scaling,
sequence windows, splits, minibatches, regression and classification metrics."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.operators import ordering


def reshape(arr: Column, rows: int, cols: int) -> Column:
    """A flat array as ``rows`` arrays of ``cols`` elements (row-major)."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)),
                       lambda r: F.slice(arr, r * cols + 1, cols))


def flatten(arr: Column) -> Column:
    return F.flatten(arr)


def outer(a: Column, b: Column, op: str = "mul") -> Column:
    """Outer sum or product of two vectors as an array of rows."""
    f = (lambda x, y: x * y) if op == "mul" else (lambda x, y: x + y)
    return F.transform(a, lambda x: F.transform(b, lambda y: f(x, y)))


def elementwise(a: Column, b: Column, op: str = "add") -> Column:
    """Elementwise combination; NULL unless both vectors have the same length."""
    ops = {"add": lambda x, y: x + y, "sub": lambda x, y: x - y, "mul": lambda x, y: x * y}
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, ops[op]))


def argmax(arr: Column) -> Column:
    """Zero-based index of the largest element; the first on ties."""
    return F.array_position(arr, F.array_max(arr)) - 1


def label_of(arr: Column, names: Sequence[str]) -> Column:
    """Class name of the argmax, from a list of names."""
    return F.get(F.array(*[F.lit(n) for n in names]), argmax(arr).cast("int"))


def minmax_scale(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each column scaled to [0, 1] by its group's min and max (0 when flat)."""
    stats = df.groupBy(*keys).agg(*[F.min(c).alias(f"_lo_{c}") for c in columns],
                                  *[F.max(c).alias(f"_hi_{c}") for c in columns])
    if keys:
        j = ordering.join_keys(df, stats, keys, "left")
    else:  # one row of statistics, as scalar subqueries
        j = df.withColumns({c: stats.select(c).scalar() for c in stats.columns})
    out = {c: F.when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), F.lit(0.0)).otherwise(
        (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))) for c in columns}
    return j.withColumns(out).drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns])


def sequence_windows(df: DataFrame, keys: Sequence[str], order_by: str, features: Sequence[str],
                     label: str, size: int = 10) -> DataFrame:
    """Windows of ``size`` consecutive rows per series, labelled with the next row's value.

    Adds ``window`` (rows as arrays of doubles), ``label`` and ``label_<order_by>``, the
    order value of the labelling row; series with ``size`` rows or fewer give no window.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    row = F.array(*[F.col(c).cast("double") for c in features])
    return (df.withColumn("window", F.collect_list(row).over(w.rowsBetween(0, size - 1)))
            .withColumn("label", F.lead(label, size).over(w).cast("double"))
            .withColumn(f"label_{order_by}", F.lead(order_by, size).over(w))
            .where(F.col(f"label_{order_by}").isNotNull()))


def split_chronological(df: DataFrame, keys: Sequence[str], order_by: str,
                        test_share: float = 0.3) -> DataFrame:
    """The last ceil(share * n) rows of each series are 'test', the others 'train'."""
    w = Window.partitionBy(*keys)
    back = F.row_number().over(w.orderBy(F.col(order_by).desc()))
    return df.withColumn("split", F.when(back <= F.ceil(F.count(F.lit(1)).over(w) * test_share),
                                         F.lit("test")).otherwise(F.lit("train")))


def minibatches(df: DataFrame, order_by: Sequence[str], id_col: str, size: int) -> DataFrame:
    """Consecutive batches of ``size`` rows in order; the last may be short."""
    placed = ordering.with_positions(df.select(id_col, *[c for c in order_by if c != id_col]),
                                     [], order_by, "_pos")
    return placed.groupBy(F.floor(F.col("_pos") / size).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", id_col))), lambda s: s[id_col]).alias("ids"))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE, MSLE, RMSLE and R squared over rows where both values are numbers."""
    y, p = F.col(actual), F.col(predicted)
    kept = df.where(y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p))
    stats = kept.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(p - y)).alias("mae"),
        F.avg(F.pow(p - y, 2)).alias("mse"),
        F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)).alias("msle"),
        F.sum(F.pow(p - y, 2)).alias("_sse"), F.var_pop(y).alias("_var"))
    return stats.select(
        "n", "mae", F.sqrt("mse").alias("rmse"), "msle", F.sqrt("msle").alias("rmsle"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def binary_cross_entropy(df: DataFrame, label: str, probability: str, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("cross_entropy"))


def cross_entropy_logits(df: DataFrame, label: str, logits: str) -> DataFrame:
    """Mean multiclass cross-entropy from logits with a stable log-sum-exp."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda a, x: a + F.exp(x - m)))
    picked = F.element_at(logits, F.col(label).cast("int") + 1)
    return df.agg(F.avg(lse - picked).alias("cross_entropy"))
