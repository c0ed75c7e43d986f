"""Jobs on what taxis earn and how busy they are, by zone and vendor (``taxi_trips``)."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions import datetime as dt
from sparkwrangle.operators.folds import Fold, fold_groups
from sparkwrangle.plans.trips import DEFAULT_MONTH, DROPOFF, PICKUP
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

#: Fares are summed as whole parts of this size, so that their order doesn't matter.
PARTS = 10_000


def _once(trips: DataFrame, *columns: str) -> DataFrame:
    """Each trip once; re-sent copies have the same id."""
    return trips.select("trip_id", *columns).dropDuplicates(["trip_id"]).drop("trip_id")


# ---------------------------------------------------------------- fares


def resampled_means(draws: int) -> Fold:
    """Sums of resampled fares, from a table ``fare, trips`` of how many trips had which fare.

    A resample holds each trip as often as a Poisson number with mean 1 says. Trips of one fare
    together follow a Poisson number too, drawn from a generator that starts from the fare.
    """
    def add(rows: pa.Table) -> np.ndarray:
        total = np.zeros((2, draws), np.int64)
        for zone, fare, trips in zip(*(rows[c].to_pylist() for c in ("pu_location_id", "fare", "trips"))):
            seed = int.from_bytes(hashlib.blake2b(f"{zone} {fare}".encode(), digest_size=8).digest())
            times = np.random.Generator(np.random.SFC64(seed)).poisson(trips, draws)
            total += np.stack([times * fare, times])
        return total

    def finish(total: np.ndarray) -> Sequence[float]:
        means = np.sort(total[0][total[1] > 0] / total[1][total[1] > 0]) / PARTS
        return np.quantile(means, [0.025, 0.975]).tolist()

    return Fold(add, lambda a, b: a + b, finish)


def zone_fare_confidence(trips: DataFrame, draws: int = 4000, least: int = 30) -> DataFrame:
    """Per pickup zone, the mean fare and the middle 95 % of the means of resampled trips.

    NaN fares are left out. Zones with fewer than ``least`` trips get no interval. Trips are
    first counted by zone and fare, so the work per zone depends on its different fares, not
    on its trips, and any layout of the input gives the same rows.
    """
    ship_package(trips.sparkSession)
    fares = (_once(trips, "pu_location_id", "fare_amount").where(~F.isnan("fare_amount"))
             .groupBy("pu_location_id", F.round(F.col("fare_amount") * PARTS).cast("long").alias("fare"))
             .agg(F.count("*").alias("trips")))
    zones = fares.groupBy("pu_location_id").agg(
        F.sum("trips").alias("trips"), F.sum(F.col("fare").cast("decimal(38,0)") * F.col("trips")).cast("double").alias("total"))
    bounds = fold_groups(fares, ["pu_location_id"], resampled_means(draws), "low double, high double")
    enough = F.col("trips") >= least
    return zones.join(bounds, "pu_location_id").select(
        "pu_location_id", "trips", (F.col("total") / F.col("trips") / PARTS).alias("mean_fare"),
        F.when(enough, F.col("low")).alias("low"), F.when(enough, F.col("high")).alias("high"))


def zone_fare_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_fare_confidence(read_table(spark, data_dir, "taxi_trips"))


# ---------------------------------------------------------------- load


def vendor_peak_load(trips: DataFrame) -> DataFrame:
    """Per vendor and day, the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup up to, not including, its dropoff. Changes are added up
    by moment and summed in order within each hour, so a busy vendor spreads over tasks. An hour's
    highest sum needs only the number under way at its start, which comes from the hours before.
    """
    days = F.expr(f"sequence(to_date({PICKUP}), to_date({DROPOFF}), interval 1 day)")
    midnights = F.transform(F.slice(days, 2, F.size(days)), lambda d: F.struct(d.cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")))
    ends = F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")))
    changes = (_once(trips, "vendor_id", PICKUP, DROPOFF).where((F.col(DROPOFF) > F.col(PICKUP)) & F.col("vendor_id").isNotNull())
               .select("vendor_id", F.inline(F.concat(ends, midnights)))
               .groupBy("vendor_id", "at").agg(F.sum("change").alias("change"))
               .withColumns({"day": F.to_date("at"), "hour": F.hour("at")}))
    within = Window.partitionBy("vendor_id", "day", "hour").orderBy("at")
    hours = (changes.withColumn("n", F.sum("change").over(within)).groupBy("vendor_id", "day", "hour")
             .agg(F.sum("change").alias("change"), F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("top")))
    before = Window.partitionBy("vendor_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("change").over(before), F.lit(0))
    peak = (hours.select("vendor_id", "day", F.struct((F.col("top.n") - start).alias("n"), "top.at").alias("top"))
            .groupBy("vendor_id", "day").agg(F.min("top").alias("top")))
    return peak.where("top.n < 0").select("vendor_id", "day", (-F.col("top.n")).alias("peak"), F.col("top.at").alias("peak_at"))


def vendor_peak_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_peak_load(read_table(spark, data_dir, "taxi_trips"))


VENDOR_PEAK_LOAD_SQL = """
WITH t AS (SELECT DISTINCT trip_id, vendor_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM taxi_trips
           WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
m AS (SELECT vendor_id, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) AS moment FROM t),
e AS (SELECT vendor_id, a AS moment, 1 AS d FROM t UNION ALL SELECT vendor_id, b, -1 FROM t UNION ALL SELECT vendor_id, moment, 0 FROM m),
s AS (SELECT vendor_id, moment, SUM(SUM(d)) OVER (PARTITION BY vendor_id ORDER BY moment) AS n FROM e GROUP BY vendor_id, moment),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_id, CAST(moment AS DATE) ORDER BY n DESC, moment) AS k FROM s WHERE n > 0)
SELECT vendor_id, CAST(moment AS DATE) AS day, n::BIGINT AS peak, moment AS peak_at FROM r WHERE k = 1
"""


def zone_taxi_balance(trips: DataFrame, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Per zone and hour of a month: taxis that left, taxis that came, and how many the zone gained since the month began."""
    start, end = dt.month_range(month_start)
    moves = F.array(*(F.struct(F.col(zone).alias("zone_id"), F.col(time).alias("at"), F.lit(out).alias("departures"),
                               F.lit(1 - out).alias("arrivals"))
                      for zone, time, out in (("pu_location_id", PICKUP, 1), ("do_location_id", DROPOFF, 0))))
    # An hour is built from the day and a number of hours, so that no time zone plays a part.
    hour = F.expr("cast(to_date(at) AS timestamp_ntz) + make_dt_interval(0, hour(at))")
    hours = (_once(trips, "pu_location_id", "do_location_id", PICKUP, DROPOFF).select(F.inline(moves))
             .where(dt.in_range(F.col("at"), start, end)).groupBy("zone_id", hour.alias("hour"))
             .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    so_far = Window.partitionBy("zone_id").orderBy("hour")  # a month has 744 hours at most
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def zone_taxi_balance_job(spark: SparkSession, data_dir: str, month_start: str = DEFAULT_MONTH) -> DataFrame:
    return zone_taxi_balance(read_table(spark, data_dir, "taxi_trips"), month_start)


ZONE_TAXI_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT trip_id, pu_location_id, do_location_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM taxi_trips),
e AS (SELECT pu_location_id AS zone_id, a AS moment, 1 AS o FROM t UNION ALL SELECT do_location_id, b, 0 FROM t),
h AS (SELECT zone_id, date_trunc('hour', moment) AS hour, SUM(o)::BIGINT AS departures, SUM(1 - o)::BIGINT AS arrivals
      FROM e WHERE moment >= TIMESTAMP '2024-12-01' AND moment < TIMESTAMP '2025-01-01' GROUP BY 1, 2)
SELECT *, (SUM(arrivals - departures) OVER (PARTITION BY zone_id ORDER BY hour))::BIGINT AS balance FROM h
"""
