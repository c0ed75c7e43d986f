"""Access by label and by position, without a hidden index.

Labels are ordinary key columns. Positions need an explicit order; they are computed
with the bucketed numbering of ``ordering`` so no single task numbers a whole table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators import ordering


def index_keys(df: DataFrame, keys: Sequence[str], cluster: bool = False,
               partitions: int | None = None) -> DataFrame:
    """Move ``keys`` first; with ``cluster`` also range-partition and sort by them, so a
    later write keeps row groups ordered and lookups by key skip most of the files."""
    out = df.select(*keys, *[c for c in df.columns if c not in keys])
    if cluster:
        out = (out.repartitionByRange(partitions, *keys) if partitions else
               out.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    return out


def row_position(df: DataFrame, order_by: Sequence, keys: Sequence[str] = (), out: str = "pos") -> DataFrame:
    """Zero-based position in ``order_by`` order, per group of ``keys``."""
    return ordering.with_positions(df, keys, order_by, out)


def loc_lookup(df: DataFrame, key: str, labels: DataFrame | Sequence, strict: bool = False) -> DataFrame:
    """Rows whose ``key`` is among ``labels``, in request order (``request_pos``).

    ``labels`` is a list or a table (request_pos, key). With ``strict`` a label that
    matches nothing raises, as an index lookup would.
    """
    spark = df.sparkSession
    if not isinstance(labels, DataFrame):
        labels = spark.createDataFrame([(i, v) for i, v in enumerate(labels)],
                                       f"request_pos int, {key} {dict(df.dtypes)[key]}")
    found = labels.join(df, key, "inner")
    if strict:
        missing = labels.join(df.select(key).distinct(), key, "left_anti")
        if missing.limit(1).count():
            raise KeyError(f"labels not found in {key}")
    return found


def loc_slice(df: DataFrame, key: str, lo, hi, order_by: Sequence[str] = ()) -> DataFrame:
    """Rows from label ``lo`` to label ``hi``, both ends included.

    Without ``order_by`` the rows count as sorted by ``key``, and labels need not exist. With
    it, the slice runs from the row labelled ``lo`` to the one labelled ``hi`` in that order,
    whatever the labels between them. The two rows are looked up first, so no row is numbered
    or shuffled. A label that is missing or stands on rows at different places raises, and a
    slice whose end comes first is empty.
    """
    if not order_by:
        return df.where(F.col(key).between(lo, hi))
    place = F.struct(*order_by)
    ends = []
    for label in (lo, hi):
        found = df.where(F.col(key) == label).select(place.alias("at")).distinct().limit(2)
        if found.count() != 1:
            raise KeyError(f"{label!r} does not mark one place in {key}")
        ends.append(found.scalar())
    return df.where(place.between(*ends))


def iloc_select(df: DataFrame, order_by: Sequence, start: int, stop: int) -> DataFrame:
    """Rows at positions start <= pos < stop in ``order_by`` order."""
    return ordering.rows_at_positions(df, order_by, start, stop)


def iloc_list(df: DataFrame, order_by: Sequence, positions: Sequence[int]) -> DataFrame:
    """Rows at listed positions (negative from the end), in list order (``request_pos``)."""
    spark = df.sparkSession
    placed = ordering.with_positions(df, [], order_by, "pos")
    n = df.select(F.count(F.lit(1))).scalar()
    wanted = spark.createDataFrame([(i, int(p)) for i, p in enumerate(positions)],
                                   "request_pos int, want long")
    wanted = wanted.withColumn("pos", F.when(F.col("want") < 0, F.col("want") + n).otherwise(F.col("want")))
    return F.broadcast(wanted).join(placed, "pos", "inner").drop("want")


def drop_labels(df: DataFrame, key: str, labels: Sequence) -> DataFrame:
    return df.where(~F.col(key).isin(list(labels)) | F.col(key).isNull())


def upsert_rows(base: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose keys exist and append the others."""
    return base.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)


def reindex_rows(df: DataFrame, key: str, labels: DataFrame | Sequence) -> DataFrame:
    """One row per requested label; unknown labels give empty rows."""
    spark = df.sparkSession
    if not isinstance(labels, DataFrame):
        labels = spark.createDataFrame([(i, v) for i, v in enumerate(labels)],
                                       f"request_pos int, {key} {dict(df.dtypes)[key]}")
    return labels.join(df, key, "left")


def reindex_columns(df: DataFrame, names: Sequence[str], fill_type: str = "string") -> DataFrame:
    """Exactly ``names`` in that order; unknown names become NULL columns."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(fill_type).alias(n)
                       for n in names])


def index_levels(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Distinct values of each key level."""
    return {k: df.select(k).distinct() for k in keys}


def level_codes(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Per key level, a dictionary ``(level, code)`` whose codes from 0 on sort like the labels.

    A missing label has the lowest code.
    """
    return {k: row_position(level, [k], out="code") for k, level in index_levels(df, keys).items()}


def encode_levels(df: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Replace the labels of each level by their codes; a label that a dictionary lacks becomes NULL."""
    for k, level in codes.items():
        df = (ordering.join_keys(df, level.select(k, F.col("code").alias("_code")), [k])
              .withColumn(k, F.col("_code")).drop("_code"))
    return df


def decode_levels(df: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Replace codes by the labels that they stand for."""
    for k, level in codes.items():
        df = df.join(level.select(F.col("code").alias(k), F.col(k).alias("_label")), k, "left").select(
            *[F.col("_label").alias(k) if c == k else F.col(c) for c in df.columns])
    return df


def swap_levels(df: DataFrame, keys: Sequence[str], a: str, b: str) -> DataFrame:
    order = list(keys)
    i, j = order.index(a), order.index(b)
    order[i], order[j] = order[j], order[i]
    return df.select(*order, *[c for c in df.columns if c not in order]).orderBy(*order)


def rename_labels(df: DataFrame, key: str, mapping: dict | None = None,
                  strip_nbsp: bool = False) -> DataFrame:
    """Rename key values by a mapping, optionally removing no-break spaces first."""
    c = F.col(key)
    if strip_nbsp:
        c = F.trim(F.regexp_replace(c, r" ", " "))
    if mapping:
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        c = F.coalesce(F.element_at(m, c), c)
    return df.withColumn(key, c)


def sort_categorical(df: DataFrame, column: str, categories: Sequence[str]) -> Column:
    """Sort key following ``categories``; values not listed sort last (as missing)."""
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(column))
    return F.nullif(pos, F.lit(0)).asc_nulls_last()
