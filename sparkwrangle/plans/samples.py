"""Feature vectors with targets for three learning tasks (``model_samples``).

Standardisation, gradient descent, MLlib regressions and classifiers, a saved-model
round trip, fixed-size minibatches and a whitespace text-record round trip.
"""

from __future__ import annotations

import io
import uuid
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import features, ordering, udfs
from sparkwrangle.session import run_dir, ship_package, write_file
from sparkwrangle.sources.tables import read_table

TEST_EVERY = 5  # rows with sample_id mod 5 = 0 form the test set
PREAMBLE_LINES = 22
FIRST_LINE = 11  # features on the first line of a record; the rest and the target follow


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_samples")


def complete_task(samples: DataFrame, task: str) -> DataFrame:
    """Rows of ``task`` whose feature vector has no NULL element."""
    return samples.where((F.col("task") == task) &
                         ~F.exists("features", lambda x: x.isNull()))


def standardize(samples: DataFrame, col: str = "features", out: str = "features_std") -> DataFrame:
    """(x - m) / s with one mean m and one sample std s over all values of all rows.

    The two statistics come from one aggregate over the exploded values and enter the
    plan as a scalar subquery.
    """
    return scaled(samples, scaling(samples, col), col, out)


def scaling(samples: DataFrame, col: str = "features") -> DataFrame:
    """One row: a struct of the mean and the sample deviation over all values of all rows."""
    return samples.select(F.explode(col).alias("_x")).agg(
        F.struct(F.avg(F.col("_x").cast("double")).alias("m"),
                 F.stddev_samp(F.col("_x").cast("double")).alias("s")).alias("ms"))


def scaled(samples: DataFrame, stats: DataFrame, col: str = "features", out: str = "features_std") -> DataFrame:
    """Apply the mean and deviation that ``scaling`` found."""
    # Higher-order functions cannot hold subqueries, so the statistics become a column first.
    with_stats = samples.withColumn("_ms", stats.scalar())
    return with_stats.withColumn(out, F.transform(
        col, lambda x: (x.cast("double") - F.col("_ms.m")) / F.col("_ms.s"))).drop("_ms")


def housing_standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(complete_task(_samples(spark, data_dir), "housing")).select(
        "sample_id", "features_std")


HOUSING_STANDARDIZE_SQL = """
WITH h AS (SELECT * FROM model_samples WHERE task = 'housing' AND NOT list_contains(list_transform(features, lambda x: x IS NULL), true)),
s AS (SELECT AVG(x::DOUBLE) AS m, STDDEV_SAMP(x::DOUBLE) AS sd FROM (SELECT unnest(features) AS x FROM h))
SELECT sample_id, list_transform(features, lambda x: (x::DOUBLE - m) / sd) AS features_std FROM h, s
"""


def gram(df: DataFrame, features: str, target: str) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """One distributed pass: X^T X, X^T y, sum y, sum y^2 and n, with X = [features, 1].

    Every task adds up the outer products of its rows [features, 1, y] in one matrix of fixed
    size, so what is shuffled grows with the tasks and not with the rows. Rows without a target
    don't count.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                z = np.column_stack([x, np.ones(len(x)), batch.column(1).to_numpy(zero_copy_only=False)])
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    rows = df.where(F.col(target).isNotNull()).select(F.col(features).cast("array<double>"), F.col(target).cast("double"))
    cells = rows.mapInArrow(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    if not cells:
        raise ValueError("no rows with a target")
    m = np.zeros((max(c.i for c in cells) + 1,) * 2)
    for c in cells:
        m[c.i, c.j] = c.v
    return m[:-1, :-1], m[:-1, -1], float(m[-2, -1]), float(m[-1, -1]), int(m[-2, -2])


def gradient_descent(df: DataFrame, features: str, target: str, steps: int = 100,
                     rate: float = 0.01) -> tuple[np.ndarray, float]:
    """Exactly ``steps`` full-batch gradient steps on mean squared error from w = 0, b = 0.

    The gradient (2/n) X^T (Xw + b - y) only needs X^T X and X^T y, so the data is read
    once and the steps run on a (d + 1)-sized system.
    """
    xtx, xty, _, _, n = gram(df, features, target)
    theta = np.zeros(xtx.shape[0])  # weights then bias
    for _ in range(steps):
        theta = theta - rate * (2.0 / n) * (xtx @ theta - xty)
    return theta[:-1], float(theta[-1])


def housing_gradient_descent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    std = standardize(complete_task(_samples(spark, data_dir), "housing"))
    w, b = gradient_descent(std, "features_std", "target")
    wl = F.array(*[F.lit(float(v)) for v in w])
    resid = F.aggregate(F.zip_with("features_std", wl, lambda x, c: x * c), F.lit(b),
                        lambda a, v: a + v) - F.col("target")
    mse = std.agg(F.avg(resid * resid)).first()[0]
    rows = [("b", b)] + [(f"w{i}", float(v)) for i, v in enumerate(w)] + [("mse", float(mse))]
    return spark.createDataFrame(rows, "param string, value double")


def _vectors(df: DataFrame, col: str, out: str = "_vec") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out, array_to_vector(F.col(col).cast("array<double>")))


def linear_regression(std: DataFrame):
    from pyspark.ml.regression import LinearRegression
    return LinearRegression(featuresCol="_vec", labelCol="target", solver="normal",
                            regParam=0.0).fit(_vectors(std, "features_std"))


def housing_linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    std = standardize(complete_task(_samples(spark, data_dir), "housing"))
    model = linear_regression(std)
    return model.transform(_vectors(std, "features_std")).select("sample_id", "target", "prediction")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.col("sample_id") % TEST_EVERY == 0
    return df.where(~test), df.where(test)


def tumor_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    return Pipeline(stages=[LogisticRegression(featuresCol="_vec", labelCol="target",
                                               maxIter=100, regParam=0.01)])


def _tumor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(standardize(complete_task(_samples(spark, data_dir), "tumor")), "features_std")


def _score_binary(model, df: DataFrame, suffix: str = "") -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    p = vector_to_array("probability")[1]
    return model.transform(df).select(
        "sample_id", "target", p.alias("probability" + suffix),
        (p >= 0.5).cast("int").alias("prediction" + suffix))


def tumor_logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(_tumor_data(spark, data_dir))
    model = tumor_pipeline().fit(train)
    return _score_binary(model, test)


def digit_classifier(train: DataFrame, hidden: int = 64, seed: int = 7):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    return MultilayerPerceptronClassifier(
        featuresCol="_vec", labelCol="label", layers=[784, hidden, 10], maxIter=300,
        blockSize=64, seed=seed, solver="l-bfgs").fit(train)


def _digit_data(spark: SparkSession, data_dir: str) -> DataFrame:
    d = complete_task(_samples(spark, data_dir), "digits").withColumn(
        "_px", F.transform("features", lambda x: x.cast("double") / 255.0))
    return _vectors(d, "_px").withColumn("label", F.col("target").cast("int"))


def digit_mlp_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    train, test = _split(_digit_data(spark, data_dir))
    model = digit_classifier(train)
    probs = vector_to_array("probability")
    return model.transform(test).select(
        "sample_id", "label", probs.alias("probabilities"),
        (F.array_position(probs, F.array_max(probs)) - 1).cast("int").alias("prediction"))


def model_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score, save, load in a new session, score again; both scores side by side."""
    from pyspark.ml import PipelineModel
    folder = run_dir(spark, "tumor_model")
    # The scaling is part of the model: its mean and deviation are computed once and saved with it.
    samples = complete_task(_samples(spark, data_dir), "tumor")
    scaling(samples).write.parquet(folder + "/scaling")
    train, test = _split(_vectors(scaled(samples, spark.read.parquet(folder + "/scaling")), "features_std"))
    model = tumor_pipeline().fit(train)
    before = _score_binary(model, test, "_before")
    before.write.mode("errorifexists").parquet(folder + "/before")
    model.write().save(folder + "/model")
    fresh = spark.newSession()
    loaded = PipelineModel.load(folder + "/model")
    again = _vectors(scaled(complete_task(_samples(fresh, data_dir), "tumor"),
                            fresh.read.parquet(folder + "/scaling")), "features_std")
    again = _score_binary(loaded, again.where(F.col("sample_id") % TEST_EVERY == 0), "_after").drop("target")
    kept = spark.read.parquet(folder + "/before")
    return kept.join(again, "sample_id").select(
        "sample_id", "probability_before", "probability_after", "prediction_before", "prediction_after")


def minibatches(samples: DataFrame, task: str = "tumor", size: int = 64) -> DataFrame:
    """Consecutive batches of ``size`` samples in sample_id order; the last may be short."""
    placed = ordering.with_positions(
        samples.where(F.col("task") == task).select("sample_id"), [], ["sample_id"], "_pos")
    grouped = placed.groupBy(F.floor(F.col("_pos") / size).alias("batch_id")).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.sort_array(F.collect_list(F.struct("_pos", "sample_id"))).alias("_s"))
    return grouped.select(F.col("batch_id").cast("long"), "rows",
                          F.transform("_s", lambda s: s["sample_id"]).alias("sample_ids"))


def sample_minibatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minibatches(_samples(spark, data_dir))


SAMPLE_MINIBATCHES_SQL = """
WITH p AS (SELECT sample_id, ROW_NUMBER() OVER (ORDER BY sample_id) - 1 AS pos FROM model_samples WHERE task = 'tumor')
SELECT (pos // 64)::BIGINT AS batch_id, COUNT(*)::INT AS rows, list(sample_id ORDER BY sample_id) AS sample_ids
FROM p GROUP BY 1
"""


# ---------------------------------------------------------------- scoring with a stored model

#: Names of each task's classes, in the order of the class numbers.
CLASS_NAMES = {"housing": ["below the median price", "median price or more"], "tumor": ["target 0", "target 1"],
               "digits": [f"digit {i}" for i in range(10)]}


def save_class_means(labelled: DataFrame, folder: str, classes: int) -> tuple[str, int]:
    """Fit each class's mean vector and one variance per feature, and save them as a file.

    ``labelled`` has ``features`` without NULL elements and a class number ``label``. Returns the
    file's path and the number of features. A class without rows is never predicted.
    """
    from pyspark.ml.stat import Summarizer
    stats = Summarizer.metrics("mean", "variance", "count").summary(F.col("_vec"))
    rows = _vectors(labelled, "features").groupBy("label").agg(stats.alias("s")).select("label", "s.*").collect()
    size = len(rows[0]["mean"])
    means, counts, within = np.zeros((classes, size)), np.zeros(classes), np.zeros(size)
    for row in rows:
        means[row["label"]], counts[row["label"]] = row["mean"].toArray(), row["count"]
        within += row["variance"].toArray() * (row["count"] - 1)
    spread = within / max(counts.sum() - len(rows), 1)
    content = io.BytesIO()
    with np.errstate(divide="ignore"):
        np.savez(content, means=means, spread=spread + 1e-3 * spread.mean() + 1e-9, prior=np.log(counts / counts.sum()))
    path = f"{folder}/class-means-{uuid.uuid4().hex}.npz"
    write_file(labelled.sparkSession, path, content.getvalue())
    return path, size


def load_class_means(path: str) -> Callable[[np.ndarray], np.ndarray]:
    """Class probabilities of samples under the saved means; missing features don't count."""
    with np.load(path) as saved:
        means, spread, prior = saved["means"], saved["spread"], saved["prior"]

    def predict(x: np.ndarray) -> np.ndarray:
        far = np.stack([np.nansum((x - mean) ** 2 / spread, axis=1) for mean in means], axis=1)
        odds = prior - far / 2
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    return predict


def score_samples(samples: DataFrame, model_file: str, load: Callable, size: int, names: Sequence[str]) -> DataFrame:
    """``sample_id, task, predicted, probability`` for every sample, from any model that ``load`` can read."""
    scored = udfs.with_model_scores(samples, model_file, load, "features", size)
    return scored.select("sample_id", "task", features.label_of(F.col("scores"), names).alias("predicted"),
                         F.array_max("scores").alias("probability"))


def sample_batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples of all tasks, each with its task's stored model, and name the predicted class.

    Models learn from four fifths of the complete samples. Housing prices are told apart by
    their median, to a thousandth of the rows. Samples of a task without any complete sample
    to learn from, or of no known task, get no prediction.
    """
    ship_package(spark)
    samples, folder, learnt = _samples(spark, data_dir), run_dir(spark, "sample_models"), []
    scored = spark.createDataFrame([], "sample_id long, task string, predicted string, probability double")
    for task, names in CLASS_NAMES.items():
        train = complete_task(samples, task).where(F.col("sample_id") % TEST_EVERY != 0)
        if train.isEmpty():
            continue
        label = F.col("target").cast("int")
        if task == "housing":
            middle = train.agg(F.percentile_approx("target", 0.5, 1000)).first()[0]
            label = (F.col("target") >= middle).cast("int")
        model = save_class_means(train.withColumn("label", label), folder, len(names))
        one = score_samples(samples.where(F.col("task") == task), model[0], load_class_means, model[1], names)
        scored = scored.union(one)
        learnt.append(task)
    without = F.col("task").isNull() | ~F.col("task").isin(learnt)
    return scored.union(samples.where(without).select("sample_id", "task", F.lit(None), F.lit(None)))


# ---------------------------------------------------------------- text records


def write_text_records(samples: DataFrame, folder: str, parts: int = 4,
                       preamble: str = "sample records") -> None:
    """Whitespace text files: a preamble, then two lines per record in sample_id order.

    Records are range-partitioned by sample_id, so each part file is sorted and part
    names follow the global order; every file starts with the same preamble.
    """
    lines = [f"# {preamble}: line {i + 1} of the preamble" for i in range(PREAMBLE_LINES)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": lines})
        for pdf in batches:
            out = []
            for feats, target in zip(pdf["features"], pdf["target"]):
                vals = [repr(float(x)) for x in feats]
                out.append(" ".join(vals[:FIRST_LINE]))
                out.append(" ".join(vals[FIRST_LINE:] + [repr(float(target))]))
            yield pd.DataFrame({"value": out})

    ship_package(samples.sparkSession)
    ordered = samples.select("sample_id", "features", "target").repartitionByRange(
        parts, "sample_id").sortWithinPartitions("sample_id")
    ordered.mapInPandas(run, "value string").write.mode("errorifexists").text(folder)


def read_text_records(spark: SparkSession, folder: str, n_features: int = 13) -> DataFrame:
    """Read record files back: skip each file's preamble, pair lines, parse numbers."""
    files = spark.read.text(folder, wholetext=True).withColumn("file", F.col("_metadata.file_path"))
    lines = files.select("file", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n"))
                         .alias("line_no", "line")).where(F.col("line_no") >= PREAMBLE_LINES)
    paired = lines.withColumn("rec", F.floor((F.col("line_no") - PREAMBLE_LINES) / 2)).groupBy(
        "file", "rec").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
    nums = F.split(F.trim(F.array_join(F.transform("_l", lambda s: s["line"]), " ")), r"\s+")
    parsed = paired.select("file", "rec", nums.cast("array<double>").alias("_v"))
    placed = ordering.with_positions(
        parsed.withColumn("_f", F.regexp_extract("file", r"part-(\d+)", 1).cast("long")),
        [], ["_f", "rec"], "record_no")
    return placed.select(
        "record_no", F.slice("_v", 1, n_features).cast("array<float>").alias("features"),
        F.element_at("_v", n_features + 1).alias("target"))


def housing_text_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    folder = run_dir(spark, "housing_text")
    write_text_records(complete_task(_samples(spark, data_dir), "housing"), folder)
    return read_text_records(spark, folder)



HOUSING_TEXT_ROUND_TRIP_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY sample_id) - 1)::BIGINT AS record_no, features, target FROM model_samples
WHERE task = 'housing' AND NOT list_contains(list_transform(features, lambda x: x IS NULL), true)
"""
