"""Set operations and reshaping: unions, melt, transpose and header promotion."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators.columns import dedupe_names


def union_rows(*frames: DataFrame) -> DataFrame:
    """Stack frames with the same columns; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_mismatched(*frames: DataFrame) -> DataFrame:
    """Stack frames with different columns; missing ones are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_keyed(frames: dict[str, DataFrame], key: str = "source") -> DataFrame:
    """Stack frames and record each row's origin in ``key``."""
    return union_mismatched(*[f.withColumn(key, F.lit(k)) for k, f in frames.items()])


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Unpivot value columns into (variable, value) rows; NULL values are kept."""
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, var_name, value_name)


def transpose(df: DataFrame, label: str, keys: Sequence[str] = (), values: Sequence[str] | None = None,
              new_label: str = "column", labels: Sequence[str] | None = None) -> DataFrame:
    """Rows become columns: one row per former column, one column per ``label`` value.

    Pass ``labels`` to fix the new columns; otherwise they are discovered with one
    distinct query (the number of labels must stay small).
    """
    values = list(values) if values is not None else [c for c in df.columns if c != label and c not in keys]
    long = df.unpivot([label, *keys], values, new_label, "_v")
    pivoted = long.groupBy(*keys, new_label)
    pivoted = pivoted.pivot(label, list(labels)) if labels is not None else pivoted.pivot(label)
    return pivoted.agg(F.first("_v"))


def promote_header(rows: DataFrame, cells: str, row_no: str, marker: str,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Find the row whose first cell is ``marker``, use it as column names, drop the rows
    above it. The header row (one per key group) is collected; names are suffixed when
    repeated."""
    header_row = rows.where(F.trim(F.col(cells)[0]) == marker)
    first = header_row.orderBy(row_no).select(cells, row_no).first()
    if first is None:
        raise ValueError(f"no row starts with {marker!r}")
    names = dedupe_names([str(c).strip() if c is not None else f"column_{i}" for i, c in enumerate(first[0])])
    body = rows.where(F.col(row_no) > first[1])
    return body.select(*keys, row_no, *[F.get(F.col(cells), i).alias(n) for i, n in enumerate(names)])
