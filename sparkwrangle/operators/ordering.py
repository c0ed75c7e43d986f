"""Order-dependent work that stays parallel when one group is huge.

A window partitioned only by a group key runs each group in one task, and a window with
no key at all runs the whole table in one task. Every helper here deals the rows into
*ranges* of their group keys and full order together, which Spark balances from a sample,
so that a large group spreads over as many tasks as it needs and small ones share a task.
Work runs inside the ranges, and results are carried from range to range through a small
table with one row per group and range. Groups of every size take this one path.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
_ROW_BITS = 33  # of monotonically_increasing_id(): the row's place within its partition


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
              how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL key is a group of its own)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias("_rk_" + k) for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed["_rk_" + k])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*["_rk_" + k for k in keys])


def _group_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def bucket_offsets(ranged: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Per group and range: its rows ``_bn``, and ``_off``, which turns ``_local`` into the place in the group.

    ``more`` are further aggregates of these rows.
    """
    counts = ranged.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_bn"), F.min("_local").alias("_from"), *more)
    earlier = _group_window(keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)) - F.col("_from")).drop("_from")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where one intermediate feeds several branches (a window pass and its per-bucket
    summary), so the source is scanned once and recovery after a lost executor reads
    the copy instead of recomputing the whole lineage.
    """
    from sparkwrangle.session import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_ranges(df: DataFrame, keys: Sequence[str], order_by: Sequence, buckets: int | None = None) -> DataFrame:
    """Rows dealt into ranges by group and order, materialised.

    ``_bucket`` numbers the ranges in order, ``_local`` the sorted rows of a range from 0 on.
    ``buckets`` sets the number of ranges; by default it is Spark's number of shuffle partitions.
    """
    by = [*keys, *order_by]
    dealt = df.repartitionByRange(buckets, *by) if buckets else df.repartitionByRange(*by)
    numbered = dealt.sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    return materialize(numbered.withColumns({
        BUCKET: F.shiftright("_row", _ROW_BITS).cast("int"),
        "_local": F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))}).drop("_row"))


def with_positions(df: DataFrame, keys: Sequence[str], order_by: Sequence,
                   out: str = "pos", buckets: int | None = None) -> DataFrame:
    """Zero-based position of each row within its group in ``order_by`` order.

    ``order_by`` holds names or sort expressions. The order must be total up to rows that
    are identical in every column that matters, so any tie order gives one answer.
    """
    keys, order_by = list(keys), list(order_by)
    w = in_ranges(df, keys, order_by, buckets)
    offsets = bucket_offsets(w, keys).select(*keys, BUCKET, "_off")
    return (join_keys(w, offsets, keys + [BUCKET], "left")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .select(*df.columns, out))


def _carry(edges: DataFrame, keys: list[str], edge: str, forward: bool, out: str) -> DataFrame:
    """``edges`` with the nearest non-NULL ``edge`` of an earlier (later) bucket of the group.

    ``edges`` has one row per group and bucket, so this window is small.
    """
    border = F.col(BUCKET) if forward else F.col(BUCKET).desc()
    w = _group_window(keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    return edges.withColumn(out, F.last(edge, ignorenulls=True).over(w))


def fill_along(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
               out: str, forward: bool = True, buckets: int | None = None) -> DataFrame:
    """Fill NULLs of ``value`` from the nearest earlier (or later) non-NULL row of the group.

    ``value`` may be any type, structs included; the result goes to ``out``.
    """
    keys, order_by = list(keys), list(order_by)
    w = in_ranges(df, keys, order_by, buckets)
    local = F.col("_local") if forward else F.col("_local").desc()
    running = (Window.partitionBy(*keys, BUCKET).orderBy(local)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = w.withColumn("_run", F.last(value, ignorenulls=True).over(running))
    known = F.col(value).isNotNull()
    pick = F.max_by if forward else F.min_by
    edges = w.groupBy(*keys, BUCKET).agg(
        pick(F.when(known, F.col(value)), F.when(known, F.col("_local"))).alias("_edge"))
    carry = _carry(edges, keys, "_edge", forward, "_carry")
    return (join_keys(run, carry, keys + [BUCKET], "left")
            .withColumn(out, F.coalesce(F.col("_run"), F.col("_carry")))
            .select(*df.columns, out))


def interpolate_linear(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                       value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Linear interpolation in row position within each group; edge NULLs stay NULL.

    The nearest known (position, value) before and after each row comes from running windows
    inside its bucket, or else from a table of the groups that go on in other buckets. A bucket
    holds at most two of these, its first and its last group, so the table is broadcast.
    """
    keys, order_by = list(keys), list(order_by)
    w = in_ranges(df, keys, order_by, buckets)
    number = F.col(value).cast("double")
    place = F.when(F.col(value).isNotNull(), F.col("_local"))
    part = Window.partitionBy(*keys, BUCKET)
    runs = w
    for side, order in (("prev", F.col("_local")), ("next", F.col("_local").desc())):
        so_far = part.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        runs = runs.withColumns({f"_{side}_p": F.last(place, ignorenulls=True).over(so_far),
                                 f"_{side}_v": F.last(value, ignorenulls=True).over(so_far)})

    edges = bucket_offsets(w, keys, F.min(place).alias("_first_p"), F.min_by(number, place).alias("_first_v"),
                           F.max(place).alias("_last_p"), F.max_by(number, place).alias("_last_v"))
    for edge in ("_first", "_last"):
        edges = edges.withColumn(edge, F.when(F.col(edge + "_p").isNotNull(), F.struct(
            (F.col("_off") + F.col(edge + "_p")).alias("p"), F.col(edge + "_v").alias("v"))))
    carry = _carry(_carry(edges, keys, "_last", True, "_carry_prev"), keys, "_first", False, "_carry_next")
    carry = (carry.where("_carry_prev IS NOT NULL OR _carry_next IS NOT NULL")
             .select(*keys, BUCKET, "_off", "_carry_prev", "_carry_next"))
    both = join_keys(runs, F.broadcast(carry), keys + [BUCKET], "left")

    def nearest(side: str) -> tuple[Column, Column]:
        other = F.col("_carry_" + side)
        return (F.coalesce(F.col(f"_{side}_p"), other["p"] - F.col("_off")),
                F.coalesce(F.col(f"_{side}_v").cast("double"), other["v"]))

    (p0, v0), (p1, v1) = nearest("prev"), nearest("next")
    between = v0 + (v1 - v0) * (F.col("_local") - p0) / (p1 - p0)
    return both.withColumn(out, F.coalesce(number, between)).select(*df.columns, out)


@dataclass
class ValueRanks:
    """Distinct values per group with their counts and the rows ranked before them.

    ``ranks``: keys, ``value``, ``_bucket``, ``_cnt`` rows with this value, ``_before``
    rows of the group with a smaller value. ``groups``: keys, ``_n`` non-NULL rows.
    ``offsets``: keys, ``_bucket``, ``_off``, ``_bn``.
    """
    ranks: DataFrame
    groups: DataFrame
    offsets: DataFrame
    keys: list[str]


def value_ranks(df: DataFrame, keys: Sequence[str], value: str,
                buckets: int | None = None) -> ValueRanks:
    """Count each distinct non-NULL ``value`` per group and the rows below it, in parallel."""
    keys = list(keys)
    base = df.select(*keys, F.col(value).alias("value")).where(F.col("value").isNotNull())
    counts = in_ranges(base.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_cnt")), keys, ["value"], buckets)
    offsets = materialize(bucket_offsets_from_counts(counts, keys))
    below = F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*keys, BUCKET).orderBy("_local")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = (counts.withColumn("_local", below.cast("long"))
             .transform(lambda d: join_keys(d, offsets.select(*keys, BUCKET, "_off"),
                                            keys + [BUCKET], "left"))
             .withColumn("_before", F.col("_off") + F.col("_local"))
             .drop("_off", "_local"))
    groups = offsets.groupBy(*keys).agg(F.sum("_bn").alias("_n"))
    return ValueRanks(ranks, groups, offsets, keys)


def bucket_offsets_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    per_bucket = counts.groupBy(*keys, BUCKET).agg(F.sum("_cnt").alias("_bn"))
    w = _group_window(keys).orderBy(BUCKET)
    return per_bucket.withColumn("_off", F.coalesce(
        F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def values_at_ranks(vr: ValueRanks, targets: DataFrame) -> DataFrame:
    """Look up the value at zero-based rank ``_r`` for each target row (keys, ``_r``, ...).

    Targets first find their bucket in the small offsets table, then join the ranks
    on (group, bucket), so a huge group is spread over its buckets.
    """
    keys = vr.keys
    # With no keys this pairs a few targets with at most ``buckets`` offset rows.
    paired = join_keys(targets, vr.offsets, keys, "inner")
    located = paired.where(
        (F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bn"))) \
        .drop("_off", "_bn")
    hit = join_keys(located, vr.ranks, keys + [BUCKET], "inner").where(
        (F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_cnt")))
    return hit.drop(BUCKET, "_cnt", "_before")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    method: str = "linear", buckets: int | None = None) -> DataFrame:
    """Exact quantiles per group: keys, ``q``, ``quantile``, ``n`` (non-NULL count).

    ``linear`` interpolates between the sorted values at zero-based positions
    floor((n-1)q) and ceil((n-1)q); ``nearest`` takes position round((n-1)q), halves up.
    """
    keys = list(keys)
    vr = value_ranks(df, keys, value, buckets)
    q_table = vr.groups.crossJoin(F.broadcast(
        df.sparkSession.createDataFrame([(float(q),) for q in qs], "q double")))
    h = (F.col("_n") - 1) * F.col("q")
    if method == "nearest":
        targets = q_table.withColumn("_r", F.floor(h + F.lit(0.5)).cast("long")) \
                         .withColumn("_side", F.lit("lo"))
    else:
        targets = (q_table.withColumn("_side", F.explode(F.array(F.lit("lo"), F.lit("hi"))))
                   .withColumn("_r", F.when(F.col("_side") == "lo", F.floor(h))
                               .otherwise(F.ceil(h)).cast("long")))
    found = values_at_ranks(vr, targets)
    agg = found.groupBy(*keys, "q", "_n").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("value"))).alias("_hi"),
        F.max(F.when(F.col("_side") == "lo", F.col("_r"))).alias("_rlo"))
    if method == "nearest":
        result = F.col("_lo").cast("double")
    else:
        frac = (F.col("_n") - 1) * F.col("q") - F.col("_rlo")
        result = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac
    return agg.select(*keys, "q", result.cast("double").alias("quantile"),
                      F.col("_n").alias("n"))


def rows_at_positions(df: DataFrame, order_by: Sequence[str], start: int, stop: int,
                      buckets: int | None = None, out: str = "pos") -> DataFrame:
    """Rows at global positions ``start <= pos < stop`` in ``order_by`` order.

    The number of rows in each range tells which ranges hold the page; only those are read
    again. Their list has one row per range at most, so broadcasting it is bounded.
    """
    ranged = in_ranges(df, [], order_by, buckets)
    offsets = bucket_offsets(ranged, [])
    wanted = offsets.where((F.col("_off") < stop) & (F.col("_off") + F.col("_bn") > start)).select(BUCKET, "_off")
    return (ranged.join(F.broadcast(wanted), BUCKET)
            .withColumn(out, F.col("_off") + F.col("_local")).where((F.col(out) >= start) & (F.col(out) < stop))
            .drop(BUCKET, "_off", "_local"))
