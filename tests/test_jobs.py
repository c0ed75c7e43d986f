"""Job laws and quality bars: reruns, upserts, round trips, brute-force checks, models."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.plans import audio, census, exams, reviews, samples, trips
from sparkwrangle.sources.tables import read_table, table_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_month_load_is_idempotent_and_quarantines(spark, sf0001, tmp_path):
    raw = table_path(sf0001, "taxi_trips")
    table, bad = str(tmp_path / "trips"), str(tmp_path / "bad")
    first = _rows(trips.load_month(spark, raw, table, bad))
    again = _rows(trips.load_month(spark, raw, table, bad))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    doubled = str(tmp_path / "doubled")
    src = read_table(spark, sf0001, "taxi_trips")
    src.unionByName(src).write.parquet(doubled)
    assert _rows(trips.load_month(spark, doubled, str(tmp_path / "t2"), str(tmp_path / "b2"))) == first
    reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"pickup outside the month", "dropoff not after pickup"}
    assert all(r[2] < r[3] for r in first)


def test_json_records_parse_back(spark, sf001):
    src = read_table(spark, sf001, "exam_scores")
    recs = {r.student_id: json.loads(r.record) for r in exams.json_records(src).collect()}
    for row in src.collect():
        rec = recs[row.student_id]
        assert list(rec) == src.columns
        assert tuple(rec.values()) == tuple(row)


def test_row_stats_match_python(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "odd"), "exam_scores")
    got = {r.student_id: r for r in exams.row_stats(src).collect()}
    for row in src.collect():
        vals = [row[c] for c in exams.SCORE_COLUMNS if row[c] is not None]
        r = got[row.student_id]
        assert r.scores_present == len(vals)
        assert (r.score_mean is None) if not vals else math.isclose(r.score_mean, sum(vals) / len(vals))
        top = max((vals.count(v) for v in vals), default=0)
        assert r.row_modes == sorted({v for v in vals if vals.count(v) == top})


def test_name_cases_match_python(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "odd"), "exam_scores")
    for r, row in zip(exams.name_cases(src).orderBy("student_id").collect(),
                      src.orderBy("student_id").collect()):
        s = row.student_name
        if s is None:
            assert r.capitalized is None and r.title is None
        else:
            assert (r.capitalized, r.title, r.swapped) == (s.capitalize(), s.title(), s.swapcase())
            assert r.starts_with_prefix == s.capitalize().startswith("M")


def test_approximate_quartiles_within_rank_error(spark, sf001):
    src = read_table(spark, sf001, "taxi_trips")
    got = trips.zone_quantiles_approx(src).collect()
    values = {}
    for r in src.select("pu_location_id", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        xs = np.array(values[r.pu_location_id])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            assert v in set(xs)
            assert (xs < v).sum() <= q * n + 0.01 * n and (xs <= v).sum() >= q * n - 0.01 * n


def test_census_header_found_by_marker(spark):
    # Made-up workbook rows for the test: two preamble rows before the block markers.
    blank = [""] * 21
    header = ["region", "all_ages"] + [f"b{i}" for i in range(21)]
    rows = [("f.xlsx", "age_bands", 0, ["title"]), ("f.xlsx", "age_bands", 1, ["note"]),
            ("f.xlsx", "age_bands", 2, ["", "total"] + blank + ["male"] + blank + ["female"]),
            ("f.xlsx", "age_bands", 3, header + header[1:] + header[1:]),
            ("f.xlsx", "age_bands", 4, ["  Gu-1 "] + ["1,500"] * 22 + ["-"] * 22 + [""] * 22)]
    df = spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>")
    long = census.load_age_bands(df)
    got = {(r.sex, r.band_no): (r.region, r.band, r.population) for r in long.collect()}
    assert len(got) == 63
    assert got[("total", 0)] == ("Gu-1", "b0", 1500)
    assert got[("male", 20)] == ("Gu-1", "b20", 0)
    assert got[("female", 3)] == ("Gu-1", "b3", None)
    pyr = {r.band_no: (r.male_k, r.female_k) for r in census.pyramid(long).collect()}
    assert pyr[0] == (0, None)


def test_stft_matches_direct_dft(spark):
    sr, n = 8000, 1500
    t = np.arange(n) / sr
    y = (0.5 * np.sin(2 * np.pi * 440 * t)).astype(np.float32)
    df = spark.createDataFrame([(1, "x", sr, y.tolist()), (2, "e", sr, [])],
                               "clip_id long, origin string, sr int, samples array<float>")
    got = {r.frame: r for r in audio.stft_summary(df).collect()}
    assert sorted(got) == list(range(n // 512 + 1))
    pad = np.concatenate([np.zeros(2048), y.astype(np.float64), np.zeros(2048)])
    w = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(4096) / 4096)
    seg = pad[512:512 + 4096] * w
    k = np.arange(2049)
    spec = np.array([np.sum(seg * np.exp(-2j * np.pi * np.arange(4096) * kk / 4096)) for kk in k[::64]])
    r = got[1]
    assert r.peak_bin == int(np.argmax(np.abs(np.fft.rfft(seg))))
    assert math.isclose(r.energy, float((np.abs(np.fft.rfft(seg)) ** 2).sum()), rel_tol=1e-9)
    assert np.allclose(np.abs(spec), np.abs(np.fft.rfft(seg))[::64])


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_tumor_classifier_quality_and_round_trip(spark, sf01):
    got = samples.tumor_logistic_regression_job(spark, sf01)
    r = got.agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("acc"),
                F.avg(-(F.col("target") * F.log(F.greatest("probability", F.lit(1e-15))) +
                        (1 - F.col("target")) * F.log(F.greatest(1 - F.col("probability"), F.lit(1e-15)))))
                .alias("ce")).first()
    assert r.acc >= 0.95 and r.ce <= 0.3
    trip = samples.model_round_trip_job(spark, sf01).collect()
    assert trip and all(x.probability_before == x.probability_after and
                        x.prediction_before == x.prediction_after for x in trip)


def test_digit_classifier_quality(spark, sf01):
    got = samples.digit_mlp_classifier_job(spark, sf01).collect()
    acc = np.mean([r.prediction == r.label for r in got])
    ce = np.mean([-math.log(max(r.probabilities[r.label], 1e-15)) for r in got])
    assert all(abs(sum(r.probabilities) - 1) < 1e-6 for r in got)
    assert acc >= 0.9 and ce <= 0.5


def test_housing_models(spark, sf01):
    pred = samples.housing_linear_regression_job(spark, sf01).collect()
    std = {r.sample_id: r.features_std for r in samples.housing_standardize_job(spark, sf01).collect()}
    x = np.array([std[r.sample_id] for r in pred])
    y = np.array([r.target for r in pred])
    a = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)

    def r2(p):
        return 1 - ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2(np.array([r.prediction for r in pred])) >= 0.98 * r2(a @ coef)
    gd = {r.param: r.value for r in samples.housing_gradient_descent_job(spark, sf01).collect()}
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(100):
        res = x @ w + b - y
        w, b = w - 0.01 * (2 / len(y)) * x.T @ res, b - 0.01 * (2 / len(y)) * res.sum()
    assert math.isclose(gd["b"], b, rel_tol=1e-9)
    assert all(math.isclose(gd[f"w{i}"], w[i], rel_tol=1e-7, abs_tol=1e-9) for i in range(len(w)))
    assert math.isclose(gd["mse"], float(((x @ w + b - y) ** 2).mean()), rel_tol=1e-9)


def test_text_classifier_beats_majority(spark, sf01):
    got = reviews.review_text_classifier_job(spark, sf01).collect()
    labels = [r.label for r in got]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    acc = np.mean([r.label == r.prediction for r in got])
    assert acc >= majority + 0.1


def test_text_records_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "records")
    src = samples.complete_task(read_table(spark, sf001, "model_samples"), "housing")
    samples.write_text_records(src, folder, parts=3)
    back = samples.read_text_records(spark, folder).orderBy("record_no").collect()
    want = src.orderBy("sample_id").collect()
    assert [r.record_no for r in back] == list(range(len(want)))
    assert [(list(r.features), r.target) for r in back] == [(list(w.features), w.target) for w in want]
