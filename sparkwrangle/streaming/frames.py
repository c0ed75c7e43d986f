"""Frames processed as a stream: each arriving frame is rotated and retimed on its own.

No state crosses frames, so the query is a stateless map from the file source to an
append-only Parquet sink; the sink's commit log and the checkpoint make every frame
land exactly once across stops, restarts and late-added files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.plans.frames import rotate_retime
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import SCHEMAS


def start_rotate_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        speed: float = 4.0, files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS["frame_images"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    out = rotate_retime(reader.parquet(source_dir), speed)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_rotated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed output rows (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(out_dir)
