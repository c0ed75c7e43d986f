"""Bucketed positions, fills, interpolation, ranks and quantiles against brute force.

The inputs are built here and include NULL group keys, NULL values, tied order keys of
identical copies, a dominant group and a group of one row. Results must not depend on
the number of buckets.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import missing, ordering


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.3 else rnd.randint(0, 9)
        rows.append((i, g, rnd.randint(0, 60), v, rnd.choice([1.5, 2.0, 2.0, 3.25, -1.0])))
    rows.append((1000, "single", 5, None, 7.0))
    rows.append((1001, "hot", 10, 4, 2.0))
    rows.append((1001, "hot", 10, 4, 2.0))  # an identical copy
    return rows


SCHEMA = "id long, g string, t long, v long, x double"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _by_group(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_positions_match_sorted_order(spark, frame, buckets):
    got = ordering.with_positions(frame, ["g"], ["t", "id"], "pos", buckets).collect()
    want = {}
    for g, rs in _by_group(_rows()).items():
        for p, r in enumerate(rs):
            want.setdefault((g, r[0]), set()).add(p)
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.id), set()).add(r.pos)
    assert seen == want


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_forward_backward_fill_and_interpolate(spark, frame, buckets):
    f = ordering.fill_along(frame, ["g"], ["t", "id"], "v", "ff", True, buckets)
    b = ordering.fill_along(f, ["g"], ["t", "id"], "v", "bf", False, buckets)
    i = ordering.interpolate_linear(b, ["g"], ["t", "id"], "v", "iv", buckets)
    got = {(r.g, r.id): (r.ff, r.bf, r.iv) for r in i.collect()}
    for g, rs in _by_group(_rows()).items():
        vals = [r[3] for r in rs]
        for p, r in enumerate(rs):
            prev = next((vals[k] for k in range(p, -1, -1) if vals[k] is not None), None)
            nxt = next((vals[k] for k in range(p, len(vals)) if vals[k] is not None), None)
            p0 = next((k for k in range(p, -1, -1) if vals[k] is not None), None)
            p1 = next((k for k in range(p, len(vals)) if vals[k] is not None), None)
            if vals[p] is not None:
                iv = float(vals[p])
            elif p0 is None or p1 is None:
                iv = None
            else:
                iv = vals[p0] + (vals[p1] - vals[p0]) * (p - p0) / (p1 - p0)
            ff, bf, giv = got[(g, r[0])]
            assert (ff, bf) == (prev, nxt)
            assert (giv is None and iv is None) or math.isclose(giv, iv)


@pytest.mark.parametrize("method", ["linear", "nearest"])
@pytest.mark.parametrize("buckets", [1, 7])
def test_exact_quantiles(spark, frame, method, buckets):
    qs = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    got = ordering.exact_quantiles(frame, ["g"], "x", qs, method, buckets).collect()
    groups = {}
    for r in _rows():
        groups.setdefault(r[1], []).append(r[4])
    for row in got:
        xs = sorted(groups[row.g])
        n = len(xs)
        h = (n - 1) * row.q
        if method == "nearest":
            want = xs[int(math.floor(h + 0.5))]
        else:
            want = float(np.quantile(np.array(xs), row.q, method="linear"))
        assert math.isclose(row.quantile, want, abs_tol=1e-9), (row, want)
        assert row.n == n
    assert len(got) == len(groups) * len(qs)


def test_rows_at_positions_is_a_global_page(spark, frame):
    got = ordering.rows_at_positions(frame, ["t", "id"], 100, 130, buckets=6).orderBy("pos").collect()
    ordered = sorted(_rows(), key=lambda r: (r[2], r[0]))
    assert [r.pos for r in got] == list(range(100, 130))
    assert [r.id for r in got] == [r[0] for r in ordered[100:130]]


def test_fill_median_and_null_profile(spark):
    df = spark.createDataFrame(
        [(1, None, 2.0), (2, 3, None), (3, 5, float("nan")), (4, None, 4.0)], "id long, a long, b double")
    prof = missing.null_profile(df).first()
    assert (prof.rows, prof.id, prof.a, prof.b) == (4, 0, 2, 1)  # NaN is a value
    filled = {r.id: r.a for r in missing.fill_median(df.select("id", "a"), ["a"]).collect()}
    assert filled == {1: 4.0, 2: 3.0, 3: 5.0, 4: 4.0}


def test_join_keys_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x long")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y long")
    got = {(r.k, r.x, r.y) for r in ordering.join_keys(left, right, ["k"]).collect()}
    assert got == {(None, 1, 10), ("a", 2, 20)}


def test_value_ranks_give_average_ranks(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 3.0), (2, 1.0)], "k long, v double")
    vr = ordering.value_ranks(df, ["k"], "v", buckets=2)
    got = {(r.k, r.value): (r._before, r._cnt) for r in vr.ranks.collect()}
    assert got == {(1, 3.0): (0, 1), (1, 5.0): (1, 2), (2, 1.0): (0, 1)}


def test_null_drops_and_fills(spark):
    df = spark.createDataFrame([(1, None, "x", float("nan")), (2, 5, None, 1.0), (None, None, None, None)],
                               "a long, b long, s string, f double")
    assert [r.a for r in missing.drop_null_rows(df).collect()] == []
    assert sorted(r.a or 0 for r in missing.drop_null_rows(df, "all").collect()) == [1, 2]
    assert missing.drop_null_columns(df.where("a is not null"), "any").columns == ["a", "f"]  # NaN is a value
    assert [r.a for r in missing.drop_nan_rows(df).collect()] == [2, None]
    typed = missing.fill_typed(df, 0).collect()
    assert [(r.a, r.b, r.s) for r in typed] == [(1, 0, "x"), (2, 5, None), (0, 0, None)]
    lit = missing.fill_literal(df, "7", ["a", "s"]).collect()
    assert [(r.a, r.s) for r in lit] == [(1, "x"), (2, "7"), (7, "7")]
    mean = {r.a: r.b for r in missing.fill_statistic(df.where("a is not null"), ["b"], "mean").collect()}
    assert mean == {1: 5.0, 2: 5.0}
    mask = missing.null_mask(df).first()
    assert tuple(mask) == (False, True, False, False)


def test_a_dominant_group_spreads_over_ranges(spark, frame):
    b = ordering.in_ranges(frame, ["g"], ["t", "id"], 10)
    per_group = {r.g: r.n for r in b.groupBy("g").agg(F.countDistinct("_bucket").alias("n")).collect()}
    assert per_group["hot"] >= 4 and per_group["single"] == 1
    got = ordering.with_positions(frame, ["g"], ["t", "id"], "pos").collect()
    want = {}
    for g, rs in _by_group(_rows()).items():
        for p, r in enumerate(rs):
            want.setdefault((g, r[0]), set()).add(p)
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.id), set()).add(r.pos)
    assert seen == want
    q = {(r.g, r.q): r.quantile for r in ordering.exact_quantiles(frame, ["g"], "x", [0.5]).collect()}
    xs = sorted(r[4] for r in _rows() if r[1] == "hot")
    assert math.isclose(q[("hot", 0.5)], float(np.quantile(xs, 0.5)))


def test_ranges_are_even_whatever_the_group_sizes(spark):
    rows = [("big", i) for i in range(10_000)] + [("mid", i) for i in range(2500)] + [("small", i) for i in range(500)]
    rows += [("tied", 7)] * 300  # rows that are equal in group and order may share a range
    df = spark.createDataFrame(rows, "g string, t long").repartition(6)
    b = ordering.in_ranges(df, ["g"], ["t"], 20)
    assert b.groupBy("_bucket").count().agg(F.max("count")).first()[0] < 3 * len(rows) / 20
    got = ordering.with_positions(df, ["g"], ["t"], "pos", 20).where("g != 'tied'")
    assert got.where("pos != t").count() == 0 and got.count() == len(rows) - 300


def test_one_group_with_tied_times_is_filled_in_order(spark):
    rows = [("hot", i // 50, i, i if i % 17 == 0 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, id long, v long").repartition(9, "id")
    got = ordering.fill_along(df, ["g"], ["t", "id"], "v", "filled", buckets=12)
    assert got.where("filled != id - id % 17 OR filled IS NULL").count() == 0
