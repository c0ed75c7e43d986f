"""Quality selection with an ordinal regression on graded ratings.

Ratings are grades from 0 (worst) upwards. One weight vector over hashed features gives a
text its score, and ordered thresholds turn the score into the probability of reaching
each grade. Features are the words that occur in the text, and how large a share of its
words has each of some shapes. Most weights are driven to zero, so that a long text isn't
judged by the sum of many meaningless ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, split_words, sums
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

HASH_BITS = 18
SAMPLE_DOCUMENTS = 8000
_LAST = np.array([ord(c) for c in "#$%&*!|"])
_PUNCTUATION = bytes(b for b in range(33, 128) if not chr(b).isalnum())


def _shape_shares(texts: list) -> np.ndarray:
    """Shares of a text's words: capitals only, repeating a word up to four places before, ending in each odd sign."""
    words = split_words(texts)
    n = np.diff(words.first)
    end = words.data[words.start + words.size - 1]
    upper = (words.data >= 65) & (words.data <= 90)
    lower = (words.data >= 97) & (words.data <= 122)
    if len(words.start):
        has_upper, has_lower = (np.logical_or.reduceat(x, words.start) for x in (upper, lower))
    else:
        has_upper = has_lower = np.zeros(0, bool)
    owner, again = words.owner(), np.zeros(len(words.key), bool)
    for k in range(1, 5):
        again[k:] |= (words.key[k:] == words.key[:-k]) & (owner[k:] == owner[:-k])
    flags = [has_upper & ~has_lower, again, *[end == c for c in _LAST]]
    return np.stack([sums(f, words.first) for f in flags], axis=1) / np.maximum(n, 1)[:, None]


def features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, without repeats, and their bounds. Each text has at least its shapes."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in blocks(texts):
        words = split_words(texts[a:b], lower=True, blank=_PUNCTUATION)
        shares = np.ceil(_shape_shares(texts[a:b]) * 5).astype(np.int64)
        shapes = np.arange(shares.shape[1]) * 8 + shares  # low numbers are kept for shapes
        shape_owner = np.repeat(np.arange(b - a), shares.shape[1])
        low = np.uint64(shares.shape[1] * 8)
        column = (words.key % (np.uint64(1 << HASH_BITS) - low) + low).astype(np.int64)
        both = np.concatenate([words.owner(), shape_owner]) << HASH_BITS | np.concatenate([column, shapes.ravel()])
        both = np.unique(both)
        found.append(both & ((1 << HASH_BITS) - 1))
        counts.append(np.bincount(both >> HASH_BITS, minlength=b - a))
    return np.concatenate(found), np.append(0, np.cumsum(np.concatenate(counts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``weights`` over features, and the score needed for an even chance of grade 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2 ... for each text."""
        score = sums(self.weights[columns].astype(np.float64), bounds)
        return _sigmoid(score[:, None] - self.thresholds)


def fit(columns: np.ndarray, bounds: np.ndarray, grade: np.ndarray, rounds: int = 300, rate: float = 0.3,
        shrink: float = 0.018) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model with an L1 penalty, by scaled proximal steps.

    The penalty falls with the root of the number of texts, as the noise in the gradients does.
    """
    shrink /= max(len(grade), 1) ** 0.5
    top = max(int(grade.max(initial=1)), 1)
    weights, size = np.zeros(1 << HASH_BITS), np.diff(bounds)
    spread = np.full(1 << HASH_BITS, 1e-6)
    share = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(0.01, 0.99)
    thresholds = -np.log(share / (1 - share))
    for _ in range(rounds):
        score = sums(weights[columns], bounds)
        reach = np.hstack([np.ones((len(grade), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grade), 1))])
        slope = reach * (1 - reach)
        rows = np.arange(len(grade))
        chance = np.maximum(reach[rows, grade] - reach[rows, grade + 1], 1e-9)
        d_score = (slope[rows, grade + 1] - slope[rows, grade]) / chance / len(grade)
        d_thresholds = np.array([(slope[grade == k, k] / chance[grade == k]).sum() -
                                 (slope[grade == k - 1, k] / chance[grade == k - 1]).sum() for k in range(1, top + 1)]) / len(grade)
        g = np.bincount(columns, np.repeat(d_score, size), minlength=len(weights))
        spread += g * g
        step = rate / np.sqrt(spread)
        weights -= step * g
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        thresholds = np.maximum.accumulate(thresholds - rate * d_thresholds)
    return OrdinalModel(weights.astype(np.float32), thresholds)


def with_features(df: DataFrame, text: str = "text", to: str = "features") -> DataFrame:
    ship_package(df.sparkSession)

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        columns, bounds = features(texts.to_pylist())
        return pa.ListArray.from_arrays(bounds.astype(np.int32), columns.astype(np.int32))

    return df.withColumn(to, hashed(F.col(text)))


def train_on(rated: DataFrame, text: str = "text", grade: str = "grade", key: str = "doc_id",
             documents: int = SAMPLE_DOCUMENTS) -> OrdinalModel | None:
    """Fit on about ``documents`` rated texts, chosen by a hash of ``key``; ``None`` if there is none."""
    rated = rated.where(F.col(grade).isNotNull())
    total = rated.count()
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(1e6 * min(1, documents / max(total, 1)) + 1)
    rows = with_features(rated.where(chosen), text, "__features").select("__features", F.col(grade).cast("int")).toArrow()
    if not rows.num_rows:
        return None
    lists = rows.column(0).combine_chunks()
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    return fit(lists.flatten().to_numpy().astype(np.int64), bounds, rows.column(1).to_numpy().astype(np.int64))


def graded(df: DataFrame, model: OrdinalModel | None, wanted: int, text: str = "text", min_chance: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` of at least grade ``wanted``, and ``kept``.

    Every text is judged whole; null and empty ones are judged as texts without words. Without
    a model everything is kept and both figures are null. Columns of these names are replaced.
    """
    if model is None:
        return df.withColumns({"expected_grade": F.lit(None).cast("double"),
                               "tail_probability": F.lit(None).cast("double"), "kept": F.lit(True)})
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected double, tail double")
    def judge(texts: pa.Array) -> pa.Array:
        tails = shared.value.tails(*features(texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])], ["expected", "tail"])

    return (df.withColumn("__grade", judge(F.col(text)))
            .withColumns({"expected_grade": F.col("__grade.expected"), "tail_probability": F.col("__grade.tail"),
                          "kept": F.col("__grade.tail") >= min_chance}).drop("__grade"))


def document_quality_grades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: 0 toxic, 1 poor, 2 good. Kept are those more likely good than not."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = train_on(documents.join(labels.withColumn("grade", grade), "doc_id"))
    return graded(documents, model, wanted=2).drop("text")
