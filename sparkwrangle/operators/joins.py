"""Joins by logical type, label alignment and interval lookup.

Only the logical join is chosen here; Spark picks broadcast-hash, shuffled-hash or
sort-merge execution from statistics and, with adaptive execution, from runtime sizes.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOW = {"inner": "inner", "left": "left", "right": "right", "full": "full",
        "semi": "left_semi", "anti": "left_anti"}


def join(a: DataFrame, b: DataFrame, on: Sequence[str], how: str = "inner",
         coalesce_keys: bool = True, suffix: str = "_right") -> DataFrame:
    """Join on equal keys (NULL keys never match).

    ``full`` with ``coalesce_keys`` gives one key column; without it both sides keep
    their keys, the right ones suffixed. Other clashing columns get ``suffix``.
    """
    on = list(on)
    if how in ("semi", "anti"):
        return a.join(b.select(*on), on, _HOW[how])
    clash = [c for c in b.columns if c in a.columns and c not in on]
    b = b.withColumnsRenamed({c: c + suffix for c in clash})
    if how == "full" and not coalesce_keys:
        b = b.withColumnsRenamed({k: k + suffix for k in on})
        cond = reduce(lambda x, y: x & y, [a[k] == b[k + suffix] for k in on])
        return a.join(b, cond, "full")
    return a.join(b, on, _HOW[how])


def align_arithmetic(a: DataFrame, b: DataFrame, keys: Sequence[str], value: str,
                     op: Callable[[Column, Column], Column], out: str = "value") -> DataFrame:
    """Combine two labelled series; a label on one side only gives NULL."""
    left = a.select(*keys, F.col(value).alias("_a"))
    right = b.select(*keys, F.col(value).alias("_b"))
    return left.join(right, list(keys), "full").select(*keys, op(F.col("_a"), F.col("_b")).alias(out))


def concat_columns(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Side-by-side frames aligned on unique keys; repeated names are suffixed."""
    out = frames[0]
    for i, f in enumerate(frames[1:], start=1):
        clash = [c for c in f.columns if c in out.columns and c not in keys]
        out = out.join(f.withColumnsRenamed({c: f"{c}_{i}" for c in clash}), list(keys), "full")
    return out


def attach_by_position(df: DataFrame, values: DataFrame, order_by: Sequence, values_order: Sequence,
                       ) -> DataFrame:
    """Attach an unlabelled column by row position (both sides numbered in their order)."""
    from sparkwrangle.operators.ordering import with_positions
    left = with_positions(df, [], order_by, "_p")
    right = with_positions(values, [], values_order, "_p")
    return left.join(right.drop(*[c for c in values_order if isinstance(c, str) and c in df.columns]),
                     "_p", "left").drop("_p")


def within_edits(df: DataFrame, text: str, words: DataFrame, word: str, limit: int = 2) -> DataFrame:
    """All pairs of ``text`` and ``word`` that at most ``limit`` edits of single characters separate, with ``edits``.

    A word is cut into ``limit + 1`` pieces. That many edits leave one piece whole, at most
    ``limit`` places from where it was, so pairs meet in an equality join on pieces and no
    text is compared with every word.
    """
    def begin(i, size):
        return F.floor(i * size / (limit + 1)).cast("int")

    i, size, shift = F.col("_i"), F.col("_size"), F.col("_shift")
    length = begin(i + 1, size) - begin(i, size)
    pieces = F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("_i")
    cut = words.select(word, F.length(word).alias("_size"), pieces).select(
        word, "_size", "_i", F.substring(word, begin(i, size) + 1, length).alias("_piece"))
    n = F.length(text)
    spread = (df.select(text, F.explode(F.sequence(F.greatest(n - limit, F.lit(0)), n + limit)).alias("_size"))
              .select(text, "_size", pieces).select("*", F.explode(F.sequence(F.lit(-limit), F.lit(limit))).alias("_shift"))
              .where(begin(i, size) + shift >= 0)
              .select(text, "_size", "_i", F.substring(text, begin(i, size) + shift + 1, length).alias("_piece")).distinct())
    return (spread.join(cut, ["_size", "_i", "_piece"]).select(text, word).distinct()
            .withColumn("edits", F.levenshtein(text, word, limit)).where("edits >= 0"))


def interval_lookup(df: DataFrame, value: str, breaks: Sequence[float],
                    lo: str = "band_lo", hi: str = "band_hi") -> DataFrame:
    """Right-closed (lo, hi] band of ``value`` from increasing ``breaks``; NULL outside.

    The band index is the number of breaks below the value, so no join is needed.
    """
    arr = F.array(*[F.lit(float(b)) for b in breaks])
    x = F.col(value)
    idx = F.size(F.filter(arr, lambda b: b < x))
    inside = x.isNotNull() & (idx >= 1) & (idx <= len(breaks) - 1)
    return df.withColumns({lo: F.when(inside, F.get(arr, idx - 1)), hi: F.when(inside, F.get(arr, idx))})


def cross_join_dimensions(a: DataFrame, b: DataFrame) -> DataFrame:
    """All pairs of two small dimension tables (the pairing is the requested output)."""
    return a.crossJoin(b)
