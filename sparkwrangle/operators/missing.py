"""Missing values: profiles, statistic fills, forward and backward fills, interpolation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators.ordering import exact_quantiles, fill_along, interpolate_linear


def null_profile(df: DataFrame, total: str = "rows") -> DataFrame:
    """One row: the total row count and, per column, the number of NULLs (NaN is a value)."""
    return df.agg(
        F.count(F.lit(1)).alias(total),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def melt_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                var: str = "variable", value: str = "value", cast: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into (variable, value) rows; NULL values are kept."""
    src = df if cast is None else df.select(
        *ids, *[F.col(c).cast(cast).alias(c) for c in columns])
    return src.unpivot(list(ids), list(columns), var, value)


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULLs of each column with that column's exact median; results are doubles."""
    long = melt_values(df, [], columns, cast="double").where(F.col("value").isNotNull())
    medians = exact_quantiles(long, ["variable"], "value", [0.5])
    one_row = medians.agg(F.struct(*[
        F.max(F.when(F.col("variable") == c, F.col("quantile"))).alias(c)
        for c in columns]).alias("m"))
    fills = one_row.scalar()  # a scalar subquery, evaluated once
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), fills[c]) for c in columns})


def fill_forward(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 value: str) -> DataFrame:
    """NULLs take the nearest earlier known value of the same group."""
    return fill_along(df, keys, order_by, value, value + "__f", True) \
        .withColumn(value, F.col(value + "__f")).drop(value + "__f")


def fill_backward(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  value: str) -> DataFrame:
    """NULLs take the nearest later known value of the same group."""
    return fill_along(df, keys, order_by, value, value + "__f", False) \
        .withColumn(value, F.col(value + "__f")).drop(value + "__f")


def interpolate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                value: str) -> DataFrame:
    """Linear interpolation in row position; leading and trailing NULLs stay NULL."""
    return interpolate_linear(df, keys, order_by, value, value + "__i") \
        .withColumn(value, F.col(value + "__i")).drop(value + "__i")


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def null_mask(df: DataFrame) -> DataFrame:
    """The frame's shape with True where a value is NULL (NaN is a value)."""
    return df.select(*[F.col(c).isNull().alias(c) for c in df.columns])


def drop_null_rows(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (``any``) or only NULLs (``all``) in ``subset``; NaN is kept."""
    cols = list(subset or df.columns)
    nulls = [F.col(c).isNull() for c in cols]
    cond = F.greatest(*nulls) if len(nulls) > 1 else nulls[0]
    if how == "all":
        cond = F.least(*nulls) if len(nulls) > 1 else nulls[0]
    return df.where(~cond)


def drop_null_columns(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop columns holding a NULL (``any``) or only NULLs (``all``).

    The schema depends on the data, so one aggregate row of counts is collected.
    """
    prof = null_profile(df, "_rows").first()
    keep = [c for c in df.columns
            if (prof[c] == 0 if how == "any" else prof[c] < prof["_rows"])]
    return df.select(*keep)


def drop_nan_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NaN in the floating columns of ``subset`` (NULL is kept)."""
    types = dict(df.dtypes)
    cols = [c for c in (subset or df.columns) if types[c] in ("float", "double")]
    for c in cols:
        df = df.where(~F.coalesce(F.isnan(c), F.lit(False)))
    return df


def fill_typed(df: DataFrame, value) -> DataFrame:
    """Fill NULLs only in columns whose type suits ``value`` (numbers, text or booleans)."""
    types = dict(df.dtypes)
    if isinstance(value, bool):
        cols = [c for c, t in types.items() if t == "boolean"]
    elif isinstance(value, (int, float)):
        cols = [c for c, t in types.items() if t in _NUMERIC]
    else:
        cols = [c for c, t in types.items() if t == "string"]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def fill_literal(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs in every (or the given) column with ``value`` converted to its type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c]))
                           for c in (columns or df.columns)})


def fill_statistic(df: DataFrame, columns: Sequence[str], strategy: str = "mean") -> DataFrame:
    """Fill NULLs with each column's min, max or mean (one aggregate), or with zero or one."""
    if strategy in ("zero", "one"):
        return fill_literal(df, 0 if strategy == "zero" else 1, columns)
    fn = {"min": F.min, "max": F.max, "mean": F.avg}[strategy]
    stats = df.agg(F.struct(*[fn(c).alias(c) for c in columns]).alias("s")).scalar()
    out = df.withColumn("_s", stats)
    types = dict(df.dtypes)
    cast = (lambda c: "double") if strategy == "mean" else (lambda c: types[c])
    return out.withColumns({c: F.coalesce(F.col(c).cast(cast(c)), F.col(f"_s.{c}").cast(cast(c)))
                            for c in columns}).drop("_s")
