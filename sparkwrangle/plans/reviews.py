"""Jobs over star-rated review texts with named splits (``review_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions.strings import contains_hangul
from sparkwrangle.operators import text
from sparkwrangle.session import run_dir, ship_package
from sparkwrangle.sources.tables import SCHEMAS, read_table

# Phone-number-like digit groups: 0, one or two digits, 3-4 digits, 4 digits,
# with no ASCII digit right before or after.
PHONE = r"(?<![0-9])(0[0-9]{1,2}-[0-9]{3,4}-[0-9]{4})(?![0-9])"
VOCAB_SIZE = 8000
MAX_LEN = 512


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_texts")


def store_by_split(reviews: DataFrame, folder: str) -> None:
    """Write the corpus partitioned by split, so a split filter reads only its files."""
    reviews.write.mode("errorifexists").partitionBy("split").parquet(folder)


def read_split_store(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["review_texts"]).parquet(folder)


def split_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("split", "label").agg(F.count(F.lit(1)).alias("reviews"))


def review_split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_dir(spark, "review_splits")
    store_by_split(_reviews(spark, data_dir), folder)
    return split_counts(read_split_store(spark, folder))


REVIEW_SPLIT_COUNTS_SQL = "SELECT split, label, COUNT(*) AS reviews FROM review_texts GROUP BY 1, 2"


def shuffle_sample(reviews: DataFrame, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) reviews per split, chosen by a seeded hash of the review id.

    The choice depends only on (seed, id), so it is the same under any partitioning;
    ``row_number() <= k`` is planned as a per-partition group limit before the shuffle.
    """
    order = Window.partitionBy("split").orderBy(
        F.xxhash64(F.lit(seed), F.col("review_id")), F.col("review_id"))
    return reviews.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k) \
        .select("review_id", "split", "label", "text")


def review_shuffle_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shuffle_sample(_reviews(spark, data_dir))


def review_vocabulary_job(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE) -> DataFrame:
    return text.build_vocabulary(_reviews(spark, data_dir), "text", size)


def review_tokenize_encode_job(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN,
                               size: int = VOCAB_SIZE) -> DataFrame:
    ship_package(spark)
    reviews = _reviews(spark, data_dir)
    vocab = text.build_vocabulary(reviews, "text", size)
    return text.encode(reviews, vocab, "review_id", "text", max_len)


def review_decode_tokens_job(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN,
                             size: int = VOCAB_SIZE) -> DataFrame:
    ship_package(spark)
    reviews = _reviews(spark, data_dir)
    vocab = text.build_vocabulary(reviews, "text", size)
    encoded = text.encode(reviews, vocab, "review_id", "text", max_len)
    return text.decode(encoded, vocab, "review_id")


def phone_numbers(reviews: DataFrame) -> DataFrame:
    found = F.regexp_extract_all(F.col("text"), F.lit(PHONE), 1)
    return reviews.select("review_id", F.posexplode(found).alias("match_no", "phone")).select(
        "review_id", F.col("match_no").cast("int"), "phone")


def review_phone_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_numbers(_reviews(spark, data_dir))


def hangul_share(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(contains_hangul(F.col("text"))).alias("with_hangul")).withColumn(
        "share", F.col("with_hangul") / F.col("reviews"))


def review_hangul_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hangul_share(_reviews(spark, data_dir))


REVIEW_HANGUL_SHARE_SQL = r"""
SELECT split, label, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE regexp_matches(text, '[\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3130}-\x{318F}]')) AS with_hangul,
       with_hangul / COUNT(*) AS share
FROM review_texts GROUP BY 1, 2
"""


def text_classifier(reviews: DataFrame, slots: int = 1 << 12):
    """Fit word-presence features and a multinomial naive Bayes model on the 'train' split.

    Every word counts: words are hashed into ``slots`` features, so the model has a fixed size.
    Slots that few words use make naive Bayes unsure; a larger corpus can take more of them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{Nd}]+",
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", binary=True, numFeatures=slots),
        NaiveBayes(featuresCol="_features", labelCol="label", smoothing=1.0),
    ])
    return pipe.fit(reviews.where(F.col("split") == "train"))


def review_text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = _reviews(spark, data_dir)
    model = text_classifier(reviews)
    scored = model.transform(reviews.where(F.col("split") == "test"))
    return scored.select("review_id", "label", F.col("prediction").cast("int").alias("prediction"))
