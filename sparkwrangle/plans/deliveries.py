"""Jobs over food delivery orders (``delivery_orders``): zone times, box plots, model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import aggregates, summaries
from sparkwrangle.operators.features import regression_metrics
from sparkwrangle.sources.tables import read_table

PEAK_HOURS = (11, 12, 13, 18, 19, 20)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_orders")


def zone_delivery_time(orders: DataFrame, min_distance: float = 2.0,
                       hours=PEAK_HOURS) -> DataFrame:
    """Mean delivery time per zone for long orders created in peak hours.

    Spark orders NaN above every number, so NaN distances are excluded explicitly.
    """
    d = F.col("distance")
    kept = orders.where((d >= min_distance) & ~F.isnan(d) & F.col("created_hour").isin(*hours))
    return kept.groupBy("pickup_zone_id").agg(F.avg("delivery_time").alias("avg_delivery_time"))


def zone_delivery_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_delivery_time(_orders(spark, data_dir))


ZONE_DELIVERY_TIME_SQL = """
SELECT pickup_zone_id, AVG(delivery_time) AS avg_delivery_time FROM delivery_orders
WHERE distance >= 2 AND NOT isnan(distance) AND created_hour IN (11, 12, 13, 18, 19, 20)
GROUP BY 1
"""


def delivery_box_stats(orders: DataFrame) -> DataFrame:
    return summaries.box_stats(orders, ["created_hour"], "delivery_time")


def delivery_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_box_stats(_orders(spark, data_dir))


_BOX_CTE = """
WITH v AS (SELECT created_hour, delivery_time AS x FROM delivery_orders WHERE delivery_time IS NOT NULL),
q AS (SELECT created_hour, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3, AVG(x) AS mean FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

DELIVERY_BOX_STATS_SQL = _BOX_CTE + """
SELECT f.created_hour, n, q1, median, q3, mean, lower_fence, upper_fence,
       MIN(x) FILTER (WHERE x >= lower_fence) AS whisker_lo, MAX(x) FILTER (WHERE x <= upper_fence) AS whisker_hi
FROM f JOIN v USING (created_hour) GROUP BY ALL
"""


def delivery_box_outliers(orders: DataFrame) -> DataFrame:
    fences = delivery_box_stats(orders)
    return summaries.box_outliers(
        orders.select("order_id", "created_hour", "delivery_time")
              .where(F.col("delivery_time").isNotNull()),
        fences, ["created_hour"], "delivery_time").select(
        "order_id", "created_hour", "delivery_time", "side")


def delivery_box_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_box_outliers(_orders(spark, data_dir))


DELIVERY_BOX_OUTLIERS_SQL = _BOX_CTE + """
SELECT order_id, created_hour, delivery_time,
       CASE WHEN delivery_time < lower_fence THEN 'low' ELSE 'high' END AS side
FROM delivery_orders JOIN f USING (created_hour)
WHERE delivery_time < lower_fence OR delivery_time > upper_fence
"""


def error_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE, MSLE, RMSLE and R squared over rows where both values are numbers."""
    return regression_metrics(df, actual, predicted)


def delivery_error_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_metrics(_orders(spark, data_dir), "delivery_time", "predicted_time")


DELIVERY_ERROR_METRICS_SQL = """
WITH k AS (SELECT delivery_time AS y, predicted_time AS p FROM delivery_orders
           WHERE y IS NOT NULL AND p IS NOT NULL AND NOT isnan(y) AND NOT isnan(p))
SELECT COUNT(*) AS n, AVG(abs(p - y)) AS mae, sqrt(AVG((p - y) ^ 2)) AS rmse,
       AVG((ln(1 + p) - ln(1 + y)) ^ 2) AS msle, sqrt(AVG((ln(1 + p) - ln(1 + y)) ^ 2)) AS rmsle,
       1 - SUM((p - y) ^ 2) / (var_pop(y) * COUNT(*)) AS r2
FROM k
"""


def nan_extremes(df: DataFrame, keys, value: str, suffix: str = "pred") -> DataFrame:
    """Max and min skipping NaN, and their NaN-propagating forms (NULLs always skipped)."""
    out = aggregates.nan_extremes(df, keys, value)
    return out.withColumnsRenamed({n: f"{n}_{suffix}" for n in ("max", "min", "nan_max", "nan_min")})


def delivery_nan_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_extremes(_orders(spark, data_dir), ["pickup_zone_id"], "predicted_time")


DELIVERY_NAN_EXTREMES_SQL = """
SELECT pickup_zone_id,
       MAX(predicted_time) FILTER (WHERE NOT isnan(predicted_time)) AS max_pred,
       MIN(predicted_time) FILTER (WHERE NOT isnan(predicted_time)) AS min_pred,
       CASE WHEN bool_or(isnan(predicted_time)) THEN 'NaN'::DOUBLE
            ELSE MAX(predicted_time) FILTER (WHERE NOT isnan(predicted_time)) END AS nan_max_pred,
       CASE WHEN bool_or(isnan(predicted_time)) THEN 'NaN'::DOUBLE
            ELSE MIN(predicted_time) FILTER (WHERE NOT isnan(predicted_time)) END AS nan_min_pred
FROM delivery_orders GROUP BY 1
"""


def zone_delivery_pace(orders: DataFrame) -> DataFrame:
    """Per zone, the line of least squares through delivery time over distance.

    ``base_minutes`` pass before an order travels, and each kilometre adds ``minutes_per_km``.
    Orders without a distance or a time don't count; one distance alone gives no line.
    """
    used = ~(F.isnull("distance") | F.isnan("distance") | F.isnull("delivery_time") | F.isnan("delivery_time"))
    x, y = F.when(used, F.col("distance")), F.when(used, F.col("delivery_time"))
    line = F.min(x) < F.max(x)
    return orders.groupBy("pickup_zone_id").agg(
        F.count(x).alias("orders"), F.when(line, F.regr_intercept(y, x)).alias("base_minutes"),
        F.when(line, F.regr_slope(y, x)).alias("minutes_per_km"))


def zone_delivery_pace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_delivery_pace(_orders(spark, data_dir))


ZONE_DELIVERY_PACE_SQL = """
WITH u AS (SELECT pickup_zone_id, CASE WHEN ok THEN distance END AS x, CASE WHEN ok THEN delivery_time END AS y
           FROM (SELECT *, NOT isnan(distance) AND NOT isnan(delivery_time) AS ok FROM delivery_orders))
SELECT pickup_zone_id, COUNT(x) AS orders, CASE WHEN MIN(x) < MAX(x) THEN regr_intercept(y, x) END AS base_minutes,
       CASE WHEN MIN(x) < MAX(x) THEN regr_slope(y, x) END AS minutes_per_km FROM u GROUP BY 1
"""
