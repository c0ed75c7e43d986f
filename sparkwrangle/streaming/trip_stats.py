"""Daily trip statistics kept current while trip files arrive.

The stream aggregates passenger and distance sums and row counts per pickup date in
Spark's state store (the month filter bounds the keys to the days of one month, so no
watermark is needed and late rows are never dropped). Few keys need few state partitions:
each one saves files of its own in every batch, so their number does not follow the
session's shuffle partitions. Each micro-batch writes the changed dates (with their full
running totals) as a new write-once run of the output table and commits it; readers keep,
per pickup_date, the row of the newest run. A batch replayed after a failure writes the
same rows again, so the result does not change, and no file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.plans.trips import DEFAULT_MONTH, PICKUP, in_month
from sparkwrangle.sources import versions
from sparkwrangle.sources.tables import SCHEMAS

STATS_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()),
    T.StructField("total_passenger", T.LongType()), T.StructField("mean_passenger", T.DoubleType()),
    T.StructField("total_distance", T.DoubleType()), T.StructField("mean_distance", T.DoubleType())])
PART = "daily"
STATE_PARTITIONS = 4
SHUFFLE = "spark.sql.shuffle.partitions"


def daily_sums(trips: DataFrame, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Per pickup date: passenger and distance sums (NULL as 0) and the row count."""
    return in_month(trips, month_start).groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("total_passenger"),
        F.sum(F.coalesce(F.col("trip_distance"), F.lit(0.0))).alias("total_distance"),
        F.count(F.lit(1)).alias("_rows"))


def start_daily_stats(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      month_start: str = DEFAULT_MONTH, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["taxi_trips"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    sums = daily_sums(reader.parquet(source_dir), month_start)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "pickup_date", "total_passenger",
            (F.col("total_passenger") / F.col("_rows")).alias("mean_passenger"),
            "total_distance", (F.col("total_distance") / F.col("_rows")).alias("mean_distance"))
        run = versions.new_run_id(f"{batch_id:012d}-")
        versions.write_run(out, table_dir, run)
        versions.commit(batch.sparkSession, table_dir, PART, run)

    writer = (sums.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(SHUFFLE)
    spark.conf.set(SHUFFLE, min(int(before), STATE_PARTITIONS))
    try:
        return writer.start()  # the stream keeps the settings it starts with
    finally:
        spark.conf.set(SHUFFLE, before)


def read_daily_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pickup_date, the row of the newest committed batch (runs sort by batch id)."""
    runs = versions.read_all_runs(spark, table_dir, PART, STATS_SCHEMA)
    rest = [c for c in STATS_SCHEMA.fieldNames() if c != "pickup_date"]
    newest = runs.groupBy("pickup_date").agg(F.max_by(F.struct(*rest), F.col("_run")).alias("_r"))
    return newest.select("pickup_date", *[F.col(f"_r.{c}").alias(c) for c in rest])
