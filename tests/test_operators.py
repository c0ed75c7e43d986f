"""The generic table operators on small built frames (with NULLs, ties and repeats)."""

import math
import random
import wave

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwrangle.operators import aggregates, columns, features, joins, labels, reshape, udfs
from sparkwrangle.sources import io, workbooks

EV = [(1, "a", 10, 1.5), (2, "a", 20, None), (3, "b", 10, 3.0), (4, None, 30, 3.0),
      (5, "b", 5, float("nan")), (6, "a", 20, 2.0)]


@pytest.fixture(scope="module")
def ev(spark):
    return spark.createDataFrame(EV, "id long, k string, t long, x double")


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_selection_helpers(spark, ev):
    assert columns.select_regex(ev, "^[kt]$").columns == ["k", "t"]
    assert columns.select_dtype(ev, "integer").columns == ["id", "t"]
    assert columns.select_dtype(ev, "numeric").columns == ["id", "t", "x"]
    assert columns.select_column_slice(ev, 1, 3).columns == ["k", "t"]
    assert columns.select_column_slice(ev, "k", "x").columns == ["k", "t", "x"]
    assert columns.insert_column(ev, 1, "z", F.lit(0)).columns == ["id", "z", "k", "t", "x"]
    assert columns.dedupe_names(["a", "a", "b", "a"]) == ["a", "a_1", "b", "a_2"]
    chained = columns.assign_chain(ev, {"u": F.col("t") * 2}, {"v": lambda d: F.col("u") + 1})
    assert {r.v for r in chained.collect()} == {21, 41, 61, 11}
    kept = columns.filter_complement(ev, F.col("k") == "a")
    assert sorted(r.id for r in kept.collect()) == [3, 4, 5]
    lenient = columns.cast_columns(spark.createDataFrame([("1",), ("x",)], "s string"), {"s": "int"}, True)
    assert [r.s for r in lenient.collect()] == [1, None]


def test_joins(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "n"), (2, "y2")], "k long, va string")
    b = spark.createDataFrame([(2, "p"), (3, "q"), (None, "m")], "k long, vb string")
    assert _set(joins.join(a, b, ["k"], "semi")) == {(2, "y"), (2, "y2")}
    assert _set(joins.join(a, b, ["k"], "anti")) == {(1, "x"), (None, "n")}
    full = joins.join(a, b, ["k"], "full")
    assert len(full.collect()) == 6 and full.columns == ["k", "va", "vb"]
    both = joins.join(a, b, ["k"], "full", coalesce_keys=False)
    assert both.columns == ["k", "va", "k_right", "vb"]
    diff = joins.align_arithmetic(a.where("va != 'y2'").withColumn("v", F.col("k") * 10),
                                  b.withColumn("v", F.lit(1)), ["k"], "v", lambda x, y: x - y)
    assert {r.k: r.value for r in diff.collect() if r.k is not None} == {1: None, 2: 19, 3: None}
    banded = joins.interval_lookup(spark.createDataFrame([(0.0,), (5.0,), (10.0,), (11.0,)], "x double"),
                                   "x", [0, 10, 20])
    assert [(r.band_lo, r.band_hi) for r in banded.collect()] == [(None, None), (0.0, 10.0), (0.0, 10.0),
                                                                  (10.0, 20.0)]


def test_label_access(spark, ev):
    got = labels.loc_lookup(ev, "id", [3, 1, 3, 99]).orderBy("request_pos").collect()
    assert [(r.request_pos, r.id) for r in got] == [(0, 3), (1, 1), (2, 3)]
    with pytest.raises(KeyError):
        labels.loc_lookup(ev, "id", [99], strict=True)
    page = labels.iloc_list(ev, ["t", "id"], [0, -1]).orderBy("request_pos").collect()
    assert [r.id for r in page] == [5, 4]
    assert [r.id for r in labels.loc_slice(ev, "id", 2, 4).collect()] == [2, 3, 4]
    up = labels.upsert_rows(ev.select("id", "t"), spark.createDataFrame([(1, 99), (7, 70)], "id long, t long"),
                            ["id"])
    assert {r.id: r.t for r in up.collect()}[1] == 99 and up.count() == 7
    re_rows = labels.reindex_rows(ev.select("id", "t"), "id", [6, 42]).orderBy("request_pos").collect()
    assert [(r.id, r.t) for r in re_rows] == [(6, 20), (42, None)]
    assert labels.reindex_columns(ev, ["t", "nope"]).columns == ["t", "nope"]
    order = ev.orderBy(labels.sort_categorical(ev, "k", ["b", "a"]), "id")
    assert [r.id for r in order.collect()] == [3, 5, 1, 2, 6, 4]


def test_aggregates(spark, ev):
    first = aggregates.group_first_last(ev, ["k"], ["t", "id"], ["id", "x"])
    assert {(r.k, r.id) for r in first.collect()} == {("a", 1), ("b", 5), (None, 4)}
    last = aggregates.group_first_last(ev, ["k"], ["t", "id"], ["id"], last=True)
    assert {(r.k, r.id) for r in last.collect()} == {("a", 6), ("b", 3), (None, 4)}
    imp = {r.k: r.x for r in aggregates.group_implode(ev, ["k"], "x", ["t", "id"]).collect()}
    assert imp["a"] == [1.5, None, 2.0]
    arg = {r.k: (r.arg_max, r.arg_min) for r in aggregates.group_arg_extreme(
        ev.where(~F.isnan("x")), ["k"], ["t", "id"], "x").collect()}
    assert arg["a"] == (2, 0)
    size = {r.k: r.size for r in aggregates.group_size(ev, ["k"]).collect()}
    assert size == {"a": 3, "b": 2}
    cd = {r.k: (r.n_unique, r.n_unique_with_null) for r in aggregates.count_distinct(ev, ["k"], "x").collect()}
    assert cd["a"] == (2, 3)
    modes = aggregates.mode_columns(spark.createDataFrame([(1, 5), (2, 5), (2, 9), (1, None)], "a long, b long"),
                                    ["a", "b"])
    assert sorted((r.column, r.mode_rank, r.value, r.freq) for r in modes.collect()) == [
        ("a", 0, 1.0, 2), ("a", 1, 2.0, 2), ("b", 0, 5.0, 2)]
    ne = {r.k: (r.max, r.nan_max) for r in aggregates.nan_extremes(ev, ["k"], "x").collect()}
    assert ne["b"][0] == 3.0 and math.isnan(ne["b"][1])


def test_reshape(spark, ev):
    m = reshape.melt(ev.select("id", "t", "x"), ["id"])
    assert m.count() == 12 and m.where("value is null").count() == 1
    grid = spark.createDataFrame([("birth", 2000, 1.0), ("birth", 2001, 2.0), ("death", 2000, 3.0)],
                                 "indicator string, period int, v double")
    wide = spark.createDataFrame([("birth", 1.0, 2.0), ("death", 3.0, None)], "indicator string, p2000 double, p2001 double")
    t = reshape.transpose(wide, "indicator", labels=["birth", "death"], new_label="period").orderBy("period").collect()
    assert [(r.period, r.birth, r.death) for r in t] == [("p2000", 1.0, 3.0), ("p2001", 2.0, None)]
    rows = spark.createDataFrame([(0, ["title", None]), (1, ["name", "name"]), (2, ["x", "y"])],
                                 "row_no long, cells array<string>")
    body = reshape.promote_header(rows, "cells", "row_no", "name").collect()
    assert body[0].asDict() == {"row_no": 2, "name": "x", "name_1": "y"}
    u = reshape.union_keyed({"c": ev.select("id"), "s": ev.select("t")})
    assert u.columns == ["id", "source", "t"] and u.count() == 12
    assert grid.count() == 3


def test_features_and_metrics(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0], [0.1, 2.0, 0.3], 1)], "a array<double>, l array<double>, y int")
    r = df.select(features.reshape(F.col("a"), 2, 2).alias("m"), features.outer(F.col("a"), F.col("a")).alias("o"),
                  features.argmax(F.col("l")).alias("am"), features.elementwise(F.col("a"), F.col("l")).alias("e")).first()
    assert r.m == [[1.0, 2.0], [3.0, 4.0]] and r.o[1][2] == 6.0 and r.am == 1 and r.e is None
    ce = features.cross_entropy_logits(df, "y", "l").first()[0]
    logits = np.array([0.1, 2.0, 0.3])
    assert math.isclose(ce, float(np.log(np.exp(logits).sum()) - logits[1]))
    mb = features.minibatches(spark.range(10).withColumnRenamed("id", "sid"), ["sid"], "sid", 4).orderBy("batch_id")
    assert [r.ids for r in mb.collect()] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_udf_hooks(spark, ev):
    plus = udfs.scalar(lambda s: s + 1, "long")
    assert sorted(r.p for r in ev.select(plus("t").alias("p")).collect()) == [6, 11, 11, 21, 21, 31]
    span = udfs.group_apply(ev.where("k is not null"), ["k"],
                            lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [len(pdf)]}), "k string, n long")
    assert _set(span) == {("a", 3), ("b", 2)}
    doubled = udfs.map_batches(ev.select("id"), lambda pdf: pd.concat([pdf, pdf]), "id long")
    assert doubled.count() == 12


def test_sources(spark, tmp_path):
    assert [r.value for r in io.gen_range(spark, 0, 1, 0.25).collect()] == [0.0, 0.25, 0.5, 0.75]
    assert [r.value for r in io.gen_linspace(spark, 0, 1, 3).collect()] == [0.0, 0.5, 1.0]
    assert io.gen_date_range(spark, "2024-12-01", "2024-12-03").count() == 3
    u1 = io.seeded_uniform(F.col("id"))
    a = spark.range(100).select(u1.alias("u")).collect()
    b = spark.range(100).repartition(7).orderBy("id").select(u1.alias("u")).collect()
    assert sorted(r.u for r in a) == sorted(r.u for r in b) and all(0 <= r.u < 1 for r in a)
    df = io.frame_from_values(spark, {"a": [1, 2], "b": ["x", None]})
    folder = str(tmp_path / "csv")
    io.sink_csv(df, folder)
    back = io.scan_csv(spark, folder, "a long, b string")
    assert _set(back) == {(1, "x"), (2, None)}
    recs = [r.record for r in io.export_records(df).collect()]
    assert recs == ['{"a":1,"b":"x"}', '{"a":2,"b":null}']
    books = tmp_path / "books"
    books.mkdir()
    (books / "one.xlsx").write_bytes(workbooks.workbook_bytes([("s", [["region", "n"], ["Gu", "1,234"]])]))
    rows = io.scan_workbooks(spark, str(books)).orderBy("row_no").collect()
    assert [r.cells for r in rows] == [["region", "n"], ["Gu", "1,234"]]
    sounds = tmp_path / "wav"
    sounds.mkdir()
    pcm = (np.sin(np.linspace(0, 20, 800)) * 20000).astype(np.int16)
    with wave.open(str(sounds / "tone.wav"), "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(pcm.tobytes())
    clip = io.scan_audio(spark, str(sounds)).first()
    assert clip.sr == 8000 and len(clip.samples) == 800
    assert np.allclose(clip.samples, pcm / 32768.0, atol=1e-6)


def test_clustered_keys_and_column_records(spark, ev):
    clustered = labels.index_keys(ev, ["k", "t"], cluster=True, partitions=2)
    assert clustered.columns[:2] == ["k", "t"] and clustered.count() == len(EV)
    recs = sorted(r.record for r in io.export_records(ev.select("id", "k").where("id <= 2")).collect())
    assert recs == ['{"id":1,"k":"a"}', '{"id":2,"k":"a"}']


def test_remaining_helpers(spark, ev):
    vals = spark.createDataFrame([(i, float(i) * 10) for i in range(6)], "vid long, score double")
    att = joins.attach_by_position(ev.select("id", "t"), vals, ["id"], ["vid"]).orderBy("id").collect()
    assert [(r.id, r.score) for r in att] == [(i + 1, i * 10.0) for i in range(6)]
    side = joins.concat_columns([ev.select("id", "t"), ev.select("id", F.col("t").alias("u"), "x")], ["id"])
    assert side.columns == ["id", "t", "u", "x"] and side.count() == 6
    g = aggregates.group_all_columns(ev.select("k", "t", "x"), ["k"], F.max)
    assert g.columns == ["k", "t", "x"]
    q = {r.k: r.quantile for r in aggregates.group_quantile(ev, ["k"], "t", 0.5).collect()}
    assert q["a"] == 20.0
    assert aggregates.table_shape(ev) == (6, 4)
    glob = aggregates.agg_global(ev.where("k = 'a'"), "t").first()
    assert (glob.sum, glob.max, glob.min, glob.median) == (50, 20, 10, 20.0)
    prod = {r.k: r.product for r in aggregates.group_product(ev.where("k is not null"), ["k"], "t").collect()}
    assert prod == {"a": 4000.0, "b": 50.0}
    assert {r.k for r in labels.index_levels(ev, ["k", "t"])["k"].collect()} == {"a", "b", None}
    assert labels.swap_levels(ev, ["k", "t"], "k", "t").columns[:2] == ["t", "k"]
    renamed = labels.rename_labels(ev, "k", {"a": "A"}).where("k = 'A'").count()
    assert renamed == 3
    assert labels.drop_labels(ev, "id", [1, 2]).count() == 4
    rest, popped = columns.pop_column(ev, "x")
    assert rest.columns == ["id", "k", "t"] and popped.columns == ["x"]
    assert columns.rename_columns(ev, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    doubled = columns.map_columns(ev, ["t"], lambda c: c * 2)
    assert sorted(r.t for r in doubled.collect()) == [10, 20, 20, 40, 40, 60]
    names = spark.createDataFrame([([0.1, 0.7, 0.2],)], "p array<double>").select(
        features.label_of(F.col("p"), ["cat", "dog", "cow"]).alias("n")).first().n
    assert names == "dog"


def test_batch_predict_hook(spark):
    def make():
        def predict(x):
            return x.sum(axis=1)
        return predict
    score = udfs.batch_predict(make, "double", batch_size=4, input_tensor_shapes=[[3]])
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([0.5, 0.5, 0.0],)], "v array<double>")
    assert [r.s for r in df.select(score("v").alias("s")).collect()] == [6.0, 1.0]


def test_transpose_discovers_labels(spark):
    wide = spark.createDataFrame([("b", 1.0, 2.0), ("a", 3.0, None)], "label string, p1 double, p2 double")
    t = reshape.transpose(wide, "label", new_label="period").orderBy("period").collect()
    assert [tuple(r) for r in t] == [("p1", 3.0, 1.0), ("p2", None, 2.0)]


def test_slice_between_labels_in_row_order(spark):
    names = ["d", "a", "f", "b", "e", "c"]
    df = spark.createDataFrame([(i // 2, i % 2, n) for i, n in enumerate(names)], "day int, no int, name string")
    series = pd.Series(range(6), index=names)
    for lo, hi in [("a", "e"), ("d", "c"), ("b", "b"), ("e", "a")]:
        got = labels.loc_slice(df, "name", lo, hi, ["day", "no"]).orderBy("day", "no").collect()
        assert [r.name for r in got] == list(series.loc[lo:hi].index)
    with pytest.raises(KeyError):
        labels.loc_slice(df, "name", "a", "z", ["day", "no"])


def test_level_codes_sort_like_labels_and_decode(spark):
    rows = [("b", 3, 1), ("a", 10, 2), (None, 3, 3), ("b", None, 4), ("c", 2, 5), ("a", 10, 6)]
    df = spark.createDataFrame(rows, "school string, class int, id int")
    codes = labels.level_codes(df, ["school", "class"])
    coded = labels.encode_levels(df, codes)
    assert {r.id: (r.school, r["class"]) for r in coded.collect()} == {1: (2, 2), 2: (1, 3), 3: (0, 2), 4: (2, 0), 5: (3, 1), 6: (1, 3)}
    assert sorted(map(tuple, labels.decode_levels(coded, codes).collect()), key=lambda r: r[2]) == rows


def test_texts_within_edits_equal_brute_force(spark):
    rng = random.Random(5)
    texts, menu = ({"".join(rng.choices("ab é", k=rng.randint(0, 8))) for _ in range(150)} for _ in range(2))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    left, right = (spark.createDataFrame([(t,) for t in s], f"{c} string") for s, c in ((texts, "t"), (menu, "w")))
    got = {tuple(r) for r in joins.within_edits(left, "t", right, "w", 2).collect()}
    assert got == {(t, w, distance(t, w)) for t in texts for w in menu if distance(t, w) <= 2}
