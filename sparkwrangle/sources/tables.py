"""Declared schemas of the raw tables and a loader that reads them without inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_POINT = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])
_BOX = T.StructType([T.StructField(n, _D) for n in ("xmin", "ymin", "width", "height")])
_DETECTION = T.StructType([
    T.StructField("score", _D),
    T.StructField("box", _BOX),
    T.StructField("keypoints", T.ArrayType(_POINT)),
])

SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": _schema(
        ("trip_id", _L), ("vendor_id", _I), ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS), ("passenger_count", _L), ("trip_distance", _D),
        ("ratecode_id", _L), ("store_and_fwd_flag", _S), ("pu_location_id", _L),
        ("do_location_id", _L), ("payment_type", _L), ("fare_amount", _D),
        ("tip_amount", _D), ("total_amount", _D)),
    "delivery_orders": _schema(
        ("order_id", _L), ("pickup_zone_id", _L), ("created_at", _TS), ("created_hour", _I),
        ("distance", _D), ("delivery_time", _D), ("predicted_time", _D)),
    "menu_items": _schema(("item", _S), ("type", _S), ("price", _L)),
    "menu_orders": _schema(
        ("order_line_id", _L), ("store_id", _L), ("item", _S), ("number_of_orders", _L),
        ("ordered_at", _TS)),
    "price_bars": _schema(
        ("ticker", _S), ("trade_date", _DATE), ("open", _L), ("high", _L), ("low", _L),
        ("close", _L), ("volume", _L), ("source_file", _S), ("loaded_at", _TS)),
    "exam_scores": _schema(
        ("student_id", _L), ("applicant_no", _S), ("student_name", _S), ("school", _S),
        ("class_name", _S), ("height_cm", _L), ("score_korean", _L), ("score_english", _L),
        ("score_math", _L), ("score_science", _L), ("score_social", _L), ("sw_language", _S)),
    "category_rates": _schema(
        ("site", _S), ("report_date", _DATE), ("cate", _S), ("lcate_name", _S),
        ("mcate_name", _S), ("total_cnt", _L), ("matched_cnt", _L), ("rate", _D),
        ("price", _L), ("diff_cnt", _L), ("add_ep_cnt", _L)),
    "census_sheet_rows": _schema(
        ("file_name", _S), ("sheet", _S), ("row_no", _L), ("cells", T.ArrayType(_S))),
    "frame_images": _schema(
        ("image_id", _L), ("video_id", _L), ("frame_no", _L), ("fps", _D), ("origin", _S),
        ("height", _I), ("width", _I), ("n_channels", _I), ("mode", _I),
        ("data", T.BinaryType()), ("detections", T.ArrayType(_DETECTION))),
    "audio_clips": _schema(
        ("clip_id", _L), ("origin", _S), ("sr", _I), ("samples", T.ArrayType(T.FloatType()))),
    "review_texts": _schema(("review_id", _L), ("split", _S), ("label", _I), ("text", _S)),
    "model_samples": _schema(
        ("sample_id", _L), ("task", _S), ("features", T.ArrayType(T.FloatType())),
        ("target", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema (Parquet, no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
