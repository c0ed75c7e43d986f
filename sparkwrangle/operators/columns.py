"""Projection and filtering: choose, derive, rename, cast and filter columns.

Every function maps a DataFrame to a DataFrame (or builds a Column) and stays inside
Catalyst, so projections and filters reach the scan.
"""

from __future__ import annotations

import re
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KINDS = {
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType, T.DecimalType),
    "string": (T.StringType,),
    "boolean": (T.BooleanType,),
    "temporal": (T.DateType, T.TimestampType, T.TimestampNTZType),
}
_KINDS["numeric"] = _KINDS["integer"] + _KINDS["float"]


def select_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Columns whose whole name matches ``pattern`` (anchored at both ends)."""
    return df.select(*[c for c in df.columns if re.fullmatch(pattern, c)])


def select_dtype(df: DataFrame, *kinds: str) -> DataFrame:
    """Columns of the given kinds: integer, float, numeric, string, boolean, temporal."""
    types = tuple(t for k in kinds for t in _KINDS[k])
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, types)])


def select_column_slice(df: DataFrame, start=None, stop=None, inclusive: bool = False) -> DataFrame:
    """By position (``start:stop`` half-open, ints) or by name (inclusive of both ends)."""
    cols = df.columns
    if isinstance(start, str) or isinstance(stop, str) or inclusive:
        a = cols.index(start) if isinstance(start, str) else (start or 0)
        b = cols.index(stop) + 1 if isinstance(stop, str) else (len(cols) if stop is None else stop + 1)
        return df.select(*cols[a:b])
    return df.select(*cols[start:stop])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def pop_column(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(rest, popped): the frame without ``name`` and the column on its own."""
    return df.drop(name), df.select(name)


def map_columns(df: DataFrame, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one expression to many columns, keeping their names and places."""
    names = set(names)
    return df.select(*[fn(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def assign_chain(df: DataFrame, *steps: dict) -> DataFrame:
    """Successive column assignments; later steps see earlier results.

    Each step maps names to Columns or to callables taking the frame so far.
    """
    for step in steps:
        df = df.withColumns({k: (v(df) if callable(v) else v) for k, v in step.items()})
    return df


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    cols = [F.col(c) for c in df.columns]
    cols.insert(position, value.alias(name))
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str] | dict) -> DataFrame:
    """Rename all columns by a list, or some by a mapping."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    return df.toDF(*names)


def dedupe_names(names: Sequence[str]) -> list[str]:
    """Suffix repeated names: a, a -> a, a_1."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    return out


def cast_columns(df: DataFrame, types: dict[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns; ``lenient`` turns unparsable values into NULL instead of failing."""
    conv = (lambda c, t: F.col(c).try_cast(t)) if lenient else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: conv(c, t) for c, t in types.items()})


def filter_complement(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is not true; rows where it is NULL are kept."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def filter_query(df: DataFrame, predicate: str) -> DataFrame:
    """Filter by a predicate written as Spark SQL text, such as "mean >= 80"."""
    return df.where(predicate)


def filter_above_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """Rows strictly above the table-wide linear q-quantile of ``column``."""
    from sparkwrangle.operators.ordering import exact_quantiles
    threshold = exact_quantiles(df, [], column, [q]).select("quantile").scalar()
    return df.where(F.col(column) > threshold)


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values among ``cols`` (NULL when none)."""
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, present)


def row_modes(cols: Sequence[Column]) -> Column:
    """Ascending array of every most frequent non-NULL value within the row."""
    vals = F.filter(F.array(*cols), lambda x: x.isNotNull())
    freq = F.transform(F.array_distinct(vals), lambda u: F.struct(
        u.alias("v"), F.size(F.filter(vals, lambda x: x == u)).alias("c")))
    top = F.array_max(F.transform(freq, lambda s: s["c"]))
    return F.array_sort(F.transform(F.filter(freq, lambda s: s["c"] == top), lambda s: s["v"]))
