"""Fleet jobs, mergeable aggregates and stored models against plain Python."""

import random
from datetime import datetime, timedelta

import numpy as np

from sparkwrangle.operators.folds import Fold, fold_groups
from sparkwrangle.plans import fleets, samples
from sparkwrangle.sources.tables import SCHEMAS, read_table


def test_a_large_group_is_folded_in_parts(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 9 + [None, "cold"]), rng.choice([1, None]), rng.gauss(0, 1)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "zone string, kind int, value double").repartition(40)

    def top(values):
        return sorted(values, reverse=True)[:3]

    fold = Fold(lambda t: (t.num_rows, top(t["value"].to_pylist())), lambda a, b: (a[0] + b[0], top(a[1] + b[1])), list)
    got = {(r.zone, r.kind): (r.n, r.top) for r in fold_groups(df, ["zone", "kind"], fold, "n long, top array<double>").collect()}
    want = {}
    for zone, kind, value in rows:
        want.setdefault((zone, kind), []).append(value)
    assert got == {key: (len(values), top(values)) for key, values in want.items()}
    assert fold_groups(df.where("false"), ["zone"], fold, "n long, top array<double>").collect() == []


def trips(spark, rows):
    full = [{name: None for name in SCHEMAS["taxi_trips"].names} | row for row in rows]
    return spark.createDataFrame(full, SCHEMAS["taxi_trips"])


def test_fare_intervals_hold_what_they_promise(spark):
    rng = np.random.default_rng(5)
    fares = {1: rng.exponential(20, 30).round(2), 2: rng.normal(15, 4, 3000).round(2), 3: np.array([7.5] * 29), 4: np.array([-3.0] * 40)}
    rows = [{"trip_id": 10_000 * zone + i, "pu_location_id": zone, "fare_amount": float(fare)} for zone, own in fares.items() for i, fare in enumerate(own)]
    rows += rows[::7] + [{"trip_id": 1, "pu_location_id": 1, "fare_amount": float("nan")}]
    got = sorted(fleets.zone_fare_confidence(trips(spark, rows)).collect())
    assert got == sorted(fleets.zone_fare_confidence(trips(spark, rows[::-1]).repartition(9)).collect())
    for row in got:
        own = fares[row.pu_location_id]
        assert row.trips == len(own) and abs(row.mean_fare - own.mean()) < 1e-9
        if len(own) < 30:
            assert row.low is None and row.high is None
            continue
        means = rng.choice(own, (20_000, len(own))).mean(axis=1)
        slack = 1e-9
        assert (means < row.low - slack).mean() <= 0.05 and (means <= row.low + slack).mean() >= 0.01
        assert (means > row.high + slack).mean() <= 0.05 and (means >= row.high - slack).mean() >= 0.01


def test_peak_load_with_long_trips_and_shared_moments(spark):
    start = datetime(2024, 11, 29)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a = start + timedelta(minutes=rng.randrange(0, 4 * 1440, 20))
        b = a + timedelta(minutes=rng.choice([-20, 0, 20, 40, 60, 1440, 4000]))
        rows.append({"trip_id": i, "vendor_id": rng.choice([1, 1, 2]), "tpep_pickup_datetime": a, "tpep_dropoff_datetime": b})
    want = {}
    for vendor in (1, 2):
        own = [(r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]) for r in rows if r["vendor_id"] == vendor]
        for k in range(10 * 1440 // 20):
            at = start + timedelta(minutes=20 * k)
            n = sum(a <= at < b for a, b in own)
            if n > want.get((vendor, at.date()), (0, None))[0]:
                want[vendor, at.date()] = n, at
    unknown = [rows[0] | {"trip_id": 1000, "vendor_id": None, "tpep_dropoff_datetime": start + timedelta(days=5)}]  # no row without a vendor
    got = fleets.vendor_peak_load(trips(spark, rows + rows[:50] + unknown)).collect()
    assert {(r.vendor_id, r.day): (r.peak, r.peak_at) for r in got} == want


def test_stored_models_score_every_sample(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = read_table(spark, folder, "model_samples")
    got = {r.sample_id: r for r in samples.sample_batch_score_job(spark, folder).collect()}
    assert len(got) == table.count() and all(r.predicted and 0 < r.probability <= 1 for r in got.values())
    rows = [r for r in table.where("task = 'tumor'").collect()]
    learnt = [r for r in rows if r.sample_id % samples.TEST_EVERY and None not in r.features]
    x, y = np.array([r.features for r in learnt], float), np.array([r.target for r in learnt])
    means = np.stack([x[y == k].mean(axis=0) for k in (0, 1)])
    spread = sum(((x[y == k] - means[k]) ** 2).sum(axis=0) for k in (0, 1)) / (len(x) - 2)
    spread = spread + 1e-3 * spread.mean() + 1e-9
    right = 0
    for r in rows:
        own = np.array([np.nan if v is None else v for v in r.features], float)
        odds = np.log([(y == 0).mean(), (y == 1).mean()]) - np.nansum((own - means) ** 2 / spread, axis=1) / 2
        assert got[r.sample_id].predicted == f"target {odds.argmax()}"
        right += odds.argmax() == r.target
    assert right / len(rows) > 0.8


def test_any_model_can_score(spark, tmp_path):
    path = tmp_path / "weights.npy"
    np.save(path, np.array([[1.0, -1.0], [0.0, 2.0]]))

    def load(file):
        weights = np.load(file)
        return lambda x: np.nan_to_num(x) @ weights

    rows = [(1, "t", [1.0, 2.0]), (2, "t", [None, 1.0]), (3, "t", None)]
    df = spark.createDataFrame(rows, "sample_id long, task string, features array<float>")
    got = samples.score_samples(df, str(path), load, 2, ["left", "right"]).orderBy("sample_id").collect()
    assert [(r.predicted, r.probability) for r in got] == [("right", 3.0), ("right", 2.0), (None, None)]


def test_samples_without_a_model_stay_unnamed(spark, tmp_path):
    rows = [(1, "tumor", [0.0, 1.0], 0.0), (2, "tumor", [4.0, 1.5], 1.0), (3, "tumor", [4.0, None], 1.0), (5, "digits", [1.0], 7.0),
            (6, "other", [1.0], 7.0), (7, None, None, None)]
    spark.createDataFrame(rows, SCHEMAS["model_samples"]).write.parquet(f"{tmp_path}/model_samples.parquet")
    got = {r.sample_id: r.predicted for r in samples.sample_batch_score_job(spark, str(tmp_path)).collect()}
    assert got == {1: "target 0", 2: "target 1", 3: "target 1", 5: None, 6: None, 7: None}
