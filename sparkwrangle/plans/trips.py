"""Jobs over metered taxi trips (``taxi_trips``).

Each ``*_job(spark, data_dir, ...)`` reads the raw table and returns a lazy DataFrame; the
functions without ``_job`` take DataFrames so they compose with other sources. Reference
SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions import bits, datetime as dt
from sparkwrangle.operators import missing, ordering, summaries
from sparkwrangle.operators.aggregates import describe, group_arg_extreme
from sparkwrangle.operators.joins import interval_lookup
from sparkwrangle.operators.windows import group_nth, head_tail
from sparkwrangle.sources.tables import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
PICKUP_ORDER = [PICKUP, "trip_id"]
DEFAULT_MONTH = "2024-12-01"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def in_month(trips: DataFrame, month_start: str) -> DataFrame:
    start, end = dt.month_range(month_start)
    return trips.where(dt.in_range(F.col(PICKUP), start, end))


# ---------------------------------------------------------------- daily and weekly


def daily_trip_stats(trips: DataFrame, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Per pickup day: passenger and distance totals and means, NULLs counted as 0."""
    pax = F.coalesce(F.col("passenger_count"), F.lit(0))
    dist = F.coalesce(F.col("trip_distance"), F.lit(0.0))
    return (in_month(trips, month_start)
            .groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.sum(pax).cast("long").alias("total_passenger"),
                 F.avg(pax).alias("mean_passenger"),
                 F.sum(dist).alias("total_distance"),
                 F.avg(dist).alias("mean_distance")))


def daily_trip_stats_job(spark: SparkSession, data_dir: str,
                         month_start: str = DEFAULT_MONTH) -> DataFrame:
    return daily_trip_stats(_trips(spark, data_dir), month_start)


DAILY_TRIP_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       SUM(COALESCE(passenger_count, 0))::BIGINT AS total_passenger,
       AVG(COALESCE(passenger_count, 0)) AS mean_passenger,
       SUM(COALESCE(trip_distance, 0)) AS total_distance,
       AVG(COALESCE(trip_distance, 0)) AS mean_distance
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
GROUP BY 1
"""


def weekly_top_payment(trips: DataFrame, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Per ISO week, the (weekday, payment type) cell with the most passengers.

    Trips are first aggregated to cells (at most 7 x payment types per week), so the
    ranking windows run over a tiny table. A week whose top value is shared has no row.
    """
    kept = in_month(trips, month_start).where(
        F.col("payment_type").isNotNull() & (F.col("payment_type") != 5))
    cells = kept.groupBy(
        dt.iso_week(F.col(PICKUP)).alias("pickup_week"),
        dt.iso_weekday(F.col(PICKUP)).alias("pickup_weekday"),
        "payment_type").agg(
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("passenger"),
        F.min(PICKUP).alias("_first"))
    week = Window.partitionBy("pickup_week")
    ranked = (cells
              .withColumn("standard_date", F.date_format(F.min("_first").over(week), "yyyy-MM-dd"))
              .withColumn("week_passenger", F.sum("passenger").over(week).cast("long"))
              .withColumn("_top", F.max("passenger").over(week))
              .withColumn("_ties", F.count_if(F.col("passenger") == F.col("_top")).over(week)))
    return ranked.where((F.col("passenger") == F.col("_top")) & (F.col("_ties") == 1)).select(
        F.col("pickup_week").cast("int"), "standard_date",
        F.col("pickup_weekday").cast("int"), "payment_type", "passenger", "week_passenger")


def weekly_top_payment_job(spark: SparkSession, data_dir: str,
                           month_start: str = DEFAULT_MONTH) -> DataFrame:
    return weekly_top_payment(_trips(spark, data_dir), month_start)


WEEKLY_TOP_PAYMENT_SQL = """
WITH kept AS (
  SELECT * FROM taxi_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
    AND payment_type IS NOT NULL AND payment_type <> 5),
cells AS (
  SELECT week(tpep_pickup_datetime) AS pickup_week, isodow(tpep_pickup_datetime) AS pickup_weekday,
         payment_type, SUM(COALESCE(passenger_count, 0))::BIGINT AS passenger,
         MIN(tpep_pickup_datetime) AS first_ts
  FROM kept GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, strftime(MIN(first_ts) OVER (PARTITION BY pickup_week), '%Y-%m-%d') AS standard_date,
         SUM(passenger) OVER (PARTITION BY pickup_week)::BIGINT AS week_passenger,
         RANK() OVER (PARTITION BY pickup_week ORDER BY passenger DESC) AS rk,
         COUNT(*) OVER (PARTITION BY pickup_week, passenger) AS same
  FROM cells)
SELECT pickup_week::INT AS pickup_week, standard_date, pickup_weekday::INT AS pickup_weekday,
       payment_type, passenger, week_passenger
FROM ranked WHERE rk = 1 AND same = 1
"""


def calendar_counts(trips: DataFrame, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per calendar date of the month, every date present (generated), zeros kept."""
    spark = trips.sparkSession
    start = F.to_date(F.lit(month_start))
    days = spark.range(1).select(F.explode(F.sequence(
        start, F.date_sub(F.add_months(start, 1), 1))).alias("pickup_date"))
    counts = in_month(trips, month_start).groupBy(
        F.to_date(PICKUP).alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))
    return days.join(counts, "pickup_date", "left").select(
        "pickup_date", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"))


def trip_calendar_counts_job(spark: SparkSession, data_dir: str,
                             month_start: str = DEFAULT_MONTH) -> DataFrame:
    return calendar_counts(_trips(spark, data_dir), month_start)


TRIP_CALENDAR_COUNTS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS pickup_date
              FROM generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips FROM taxi_trips
      WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
      GROUP BY 1)
SELECT days.pickup_date, COALESCE(c.trips, 0)::BIGINT AS trips FROM days LEFT JOIN c USING (pickup_date)
"""


# ---------------------------------------------------------------- row-level functions


def calendar_parts(trips: DataFrame) -> DataFrame:
    ts = F.col(PICKUP)
    return trips.select(
        "trip_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
        F.second(ts).cast("int").alias("second"), dt.weekday0(ts).alias("weekday0"),
        dt.iso_weekday(ts).alias("iso_weekday"), dt.iso_year(ts).cast("int").alias("iso_year"),
        dt.iso_week(ts).alias("iso_week"),
        F.date_format(ts, "yyyy-MM-dd").alias("date_text"),
        F.date_format(ts, "yyyyMMdd").alias("date_compact"),
        F.date_format(ts, "yyyy-MM").alias("month_text"))


def trip_calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_parts(_trips(spark, data_dir))


TRIP_CALENDAR_PARTS_SQL = """
SELECT trip_id, year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month,
       day(tpep_pickup_datetime)::INT AS day, hour(tpep_pickup_datetime)::INT AS hour,
       minute(tpep_pickup_datetime)::INT AS minute, second(tpep_pickup_datetime)::INT AS second,
       (isodow(tpep_pickup_datetime) - 1)::INT AS weekday0, isodow(tpep_pickup_datetime)::INT AS iso_weekday,
       isoyear(tpep_pickup_datetime)::INT AS iso_year, week(tpep_pickup_datetime)::INT AS iso_week,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS date_text,
       strftime(tpep_pickup_datetime, '%Y%m%d') AS date_compact,
       strftime(tpep_pickup_datetime, '%Y-%m') AS month_text
FROM taxi_trips
"""


def code_bits(trips: DataFrame) -> DataFrame:
    v, p = F.col("vendor_id").cast("long"), F.col("payment_type").cast("long")
    return trips.select(
        "trip_id", v.bitwiseAND(p).alias("v_and_p"), v.bitwiseOR(p).alias("v_or_p"),
        v.bitwiseXOR(p).alias("v_xor_p"), bits.bit_not(v).alias("not_v"),
        F.shiftleft(v, 2).alias("v_shl2"), F.shiftright(v, 1).alias("v_shr1"),
        bits.binary_text(v).alias("v_bin"))


def trip_code_bits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_bits(_trips(spark, data_dir))


TRIP_CODE_BITS_SQL = """
SELECT trip_id, (vendor_id::BIGINT & payment_type) AS v_and_p, (vendor_id::BIGINT | payment_type) AS v_or_p,
       xor(vendor_id::BIGINT, payment_type) AS v_xor_p, (-(vendor_id::BIGINT + 1)) AS not_v,
       (vendor_id::BIGINT << 2) AS v_shl2, (vendor_id::BIGINT >> 1) AS v_shr1,
       CASE WHEN vendor_id < 0 THEN '-0b' ELSE '0b' END || bin(abs(vendor_id::BIGINT)) AS v_bin
FROM taxi_trips
"""


def duration_text(trips: DataFrame) -> DataFrame:
    d = dt.seconds_between(F.col(PICKUP), F.col(DROPOFF))
    days, secs = dt.split_days_seconds(d)
    return trips.select("trip_id", days.alias("duration_days"), secs.alias("duration_seconds"),
                        dt.hms_text(d).alias("duration_text"))


def trip_duration_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_text(_trips(spark, data_dir))


TRIP_DURATION_TEXT_SQL = """
WITH d AS (SELECT trip_id, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM taxi_trips)
SELECT trip_id, floor(s / 86400)::BIGINT AS duration_days, (s - 86400 * floor(s / 86400))::BIGINT AS duration_seconds,
       CASE WHEN s >= 0 THEN lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0')
            || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') END AS duration_text
FROM d
"""


def not_card_payment(trips: DataFrame) -> DataFrame:
    """Rows where payment_type = 1 is not true: other types and NULL types."""
    card = F.coalesce(F.col("payment_type") == 1, F.lit(False))
    return trips.where(~card).select("trip_id", "payment_type", "total_amount")


def trip_not_card_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_card_payment(_trips(spark, data_dir))


TRIP_NOT_CARD_PAYMENT_SQL = """
SELECT trip_id, payment_type, total_amount FROM taxi_trips WHERE payment_type IS DISTINCT FROM 1
"""


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.null_profile(_trips(spark, data_dir))


def _null_profile_sql() -> str:
    cols = ["trip_id", "vendor_id", PICKUP, DROPOFF, "passenger_count", "trip_distance",
            "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id",
            "payment_type", "fare_amount", "tip_amount", "total_amount"]
    parts = ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in cols)
    return f"SELECT COUNT(*) AS rows, {parts} FROM taxi_trips"


TRIP_NULL_PROFILE_SQL = _null_profile_sql()


# ---------------------------------------------------------------- bins, shares, curves

HIST_BINS, HIST_LO, HIST_HI = 10, 0.0, 20.0


def trip_distance_histogram_job(spark: SparkSession, data_dir: str, bins: int = HIST_BINS,
                                lo: float = HIST_LO, hi: float = HIST_HI) -> DataFrame:
    return summaries.histogram(_trips(spark, data_dir), "trip_distance", bins, lo, hi)


def _hist_sql(select_tail: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""
WITH b AS (SELECT {g}CASE WHEN trip_distance = 20 THEN 10 ELSE floor(trip_distance / 2)::INT + 1 END AS bin
           FROM taxi_trips WHERE trip_distance >= 0 AND trip_distance <= 20),
bins AS (SELECT range::INT AS bin FROM range(1, 11)),
c AS (SELECT {g}bin, COUNT(*) AS trips FROM b GROUP BY ALL)
{select_tail}"""


TRIP_DISTANCE_HISTOGRAM_SQL = _hist_sql("""
SELECT bins.bin, (bins.bin - 1) * 2.0 AS bin_lo, bins.bin * 2.0 AS bin_hi, COALESCE(c.trips, 0)::BIGINT AS trips
FROM bins LEFT JOIN c USING (bin)""")


def trip_distance_density_job(spark: SparkSession, data_dir: str, bins: int = HIST_BINS,
                              lo: float = HIST_LO, hi: float = HIST_HI) -> DataFrame:
    hist = summaries.histogram(_trips(spark, data_dir), "trip_distance", bins, lo, hi)
    return summaries.histogram_density(hist, lo, hi, bins)


TRIP_DISTANCE_DENSITY_SQL = _hist_sql("""
, h AS (SELECT bins.bin, COALESCE(c.trips, 0)::BIGINT AS trips FROM bins LEFT JOIN c USING (bin))
SELECT bin, trips, trips / (SUM(trips) OVER () * 2.0) AS density,
       SUM(trips) OVER (ORDER BY bin) / SUM(trips) OVER () AS cumulative FROM h""")


def payment_histograms(trips: DataFrame, bins: int = HIST_BINS, lo: float = HIST_LO,
                       hi: float = HIST_HI) -> DataFrame:
    """Per payment type histograms on shared edges with the stacked base of each bar."""
    hist = summaries.histogram(trips, "trip_distance", bins, lo, hi, group="payment_type")
    order = F.col("payment_type").asc_nulls_last()
    return summaries.stacked_base(hist, "bin", order, "trips").select(
        "payment_type", "bin", "trips", F.col("stacked_below").cast("long"))


def trip_payment_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_histograms(_trips(spark, data_dir))


TRIP_PAYMENT_HISTOGRAMS_SQL = _hist_sql("""
, g AS (SELECT DISTINCT payment_type FROM taxi_trips),
grid AS (SELECT g.payment_type, bins.bin FROM g CROSS JOIN bins),
h AS (SELECT grid.payment_type, grid.bin, COALESCE(c.trips, 0)::BIGINT AS trips
      FROM grid LEFT JOIN c ON grid.bin = c.bin AND grid.payment_type IS NOT DISTINCT FROM c.payment_type)
SELECT payment_type, bin, trips,
       COALESCE(SUM(trips) OVER (PARTITION BY bin ORDER BY payment_type ASC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS stacked_below
FROM h""", group="payment_type")


def trip_distance_normal_fit_job(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    return summaries.normal_fit(_trips(spark, data_dir), "trip_distance", points)


TRIP_DISTANCE_NORMAL_FIT_SQL = """
WITH s AS (SELECT AVG(trip_distance) AS m, STDDEV_SAMP(trip_distance) AS sd,
                  MIN(trip_distance) AS lo, MAX(trip_distance) AS hi FROM taxi_trips),
p AS (SELECT range::INT AS point FROM range(0, 50))
SELECT point, lo + point * (hi - lo) / 49 AS x,
       exp(-pow(lo + point * (hi - lo) / 49 - m, 2) / (2 * pow(sd, 2))) / (sd * sqrt(2 * pi())) AS density
FROM p, s
"""


def payment_share(trips: DataFrame) -> DataFrame:
    return summaries.category_share(trips, "payment_type", "trips")


def trip_payment_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_share(_trips(spark, data_dir))


TRIP_PAYMENT_SHARE_SQL = """
WITH c AS (SELECT payment_type, COUNT(*) AS trips FROM taxi_trips GROUP BY 1),
p AS (SELECT payment_type, trips, round_even(100.0 * trips / (SELECT COUNT(*) FROM taxi_trips), 1) AS percent FROM c)
SELECT payment_type, trips, percent,
       CASE WHEN percent >= 10 THEN printf('%.1f', percent) || '%' ELSE '' END AS label FROM p
"""


FARE_BREAKS = [0.0, 10.0, 20.0, 30.0, 50.0, 100.0, 1000.0]


def fare_bands(trips: DataFrame, breaks: Sequence[float] = FARE_BREAKS) -> DataFrame:
    """Right-closed bands (lo, hi] of total_amount; values in no band get NULL edges."""
    return interval_lookup(trips.select("trip_id", "total_amount"), "total_amount", breaks)


def trip_fare_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_bands(_trips(spark, data_dir))


TRIP_FARE_BANDS_SQL = """
WITH br AS (SELECT * FROM (VALUES (0.0, 10.0), (10.0, 20.0), (20.0, 30.0), (30.0, 50.0), (50.0, 100.0), (100.0, 1000.0)) t(lo, hi))
SELECT trip_id, total_amount, br.lo::DOUBLE AS band_lo, br.hi::DOUBLE AS band_hi
FROM taxi_trips LEFT JOIN br ON total_amount > br.lo AND total_amount <= br.hi
"""


# ---------------------------------------------------------------- quantiles and describe


def above_quantile(trips: DataFrame, q: float = 0.8) -> DataFrame:
    """Rows whose total_amount exceeds the table-wide linear q-quantile."""
    qt = ordering.exact_quantiles(trips, [], "total_amount", [q])
    threshold = qt.select("quantile").scalar()
    return trips.where(F.col("total_amount") > threshold).select(
        "trip_id", "total_amount", threshold.alias("threshold"))


def trip_fare_above_quantile_job(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    return above_quantile(_trips(spark, data_dir), q)


TRIP_FARE_ABOVE_QUANTILE_SQL = """
WITH t AS (SELECT quantile_cont(total_amount, 0.8) AS threshold FROM taxi_trips)
SELECT trip_id, total_amount, threshold FROM taxi_trips, t WHERE total_amount > threshold
"""

DESCRIBE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def trip_fare_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_trips(spark, data_dir), DESCRIBE_COLUMNS)


def _describe_sql() -> str:
    cols = DESCRIBE_COLUMNS
    stats = [("count", "COUNT({c})::DOUBLE"), ("mean", "AVG({c})"), ("std", "STDDEV_SAMP({c})"),
             ("min", "MIN({c})::DOUBLE"), ("25%", "quantile_cont({c}, 0.25)"),
             ("50%", "quantile_cont({c}, 0.5)"), ("75%", "quantile_cont({c}, 0.75)"),
             ("max", "MAX({c})::DOUBLE")]
    parts = []
    for name, expr in stats:
        vals = ", ".join(f"round_even(({expr.format(c=c)})::DOUBLE, 1) AS {c}" for c in cols)
        parts.append(f"SELECT '{name}' AS stat, {vals} FROM taxi_trips")
    return "\nUNION ALL\n".join(parts)


TRIP_FARE_DESCRIBE_SQL = _describe_sql()


def zone_quantile(trips: DataFrame, q: float = 0.5) -> DataFrame:
    """Per pickup zone, the nearest-rank q-quantile of trip distance (a value that occurs)."""
    qs = ordering.exact_quantiles(trips, ["pu_location_id"], "trip_distance", [q], "nearest")
    return qs.select("pu_location_id", F.col("quantile").alias("distance_q"))


def trip_zone_quantile_job(spark: SparkSession, data_dir: str, q: float = 0.5) -> DataFrame:
    return zone_quantile(_trips(spark, data_dir), q)


TRIP_ZONE_QUANTILE_SQL = """
WITH r AS (SELECT pu_location_id, trip_distance,
                  ROW_NUMBER() OVER (PARTITION BY pu_location_id ORDER BY trip_distance) - 1 AS pos,
                  COUNT(*) OVER (PARTITION BY pu_location_id) AS n FROM taxi_trips)
SELECT pu_location_id, trip_distance AS distance_q FROM r WHERE pos = floor((n - 1) * 0.5 + 0.5)
"""


def zone_quantiles_approx(trips: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per zone approximate quartiles and 99th percentile within the stated rank error."""
    accuracy = max(100, int(10 / rank_error))
    qs = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("rows"), qs.alias("_q")).select(
        "pu_location_id", "rows", *[F.col("_q")[i].alias(n)
                                    for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def trip_zone_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_quantiles_approx(_trips(spark, data_dir))


def fill_median(trips: DataFrame) -> DataFrame:
    return missing.fill_median(trips.select("trip_id", "passenger_count", "payment_type"),
                               ["passenger_count", "payment_type"])


def trip_fill_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_median(_trips(spark, data_dir))


TRIP_FILL_MEDIAN_SQL = """
SELECT trip_id,
       COALESCE(passenger_count::DOUBLE, (SELECT median(passenger_count) FROM taxi_trips)) AS passenger_count,
       COALESCE(payment_type::DOUBLE, (SELECT median(payment_type) FROM taxi_trips)) AS payment_type
FROM taxi_trips
"""


# ---------------------------------------------------------------- ranks and positions


def zone_fare_rank(trips: DataFrame) -> DataFrame:
    """Average rank of total_amount within the zone, highest first (ties share the mean rank).

    Distinct (zone, amount) counts are ranked in range buckets, then joined back on
    (zone, amount), so a busy zone is spread over many tasks.
    """
    vr = ordering.value_ranks(trips, ["pu_location_id"], "total_amount")
    ranks = vr.ranks.join(vr.groups, ["pu_location_id"], "inner").select(
        "pu_location_id", F.col("value").alias("total_amount"),
        ((F.col("_n") - F.col("_before") - F.col("_cnt"))
         + (F.col("_cnt") + 1) / 2.0).alias("fare_rank"))
    return trips.select("trip_id", "pu_location_id", "total_amount").join(
        ranks, ["pu_location_id", "total_amount"], "left").select(
        "trip_id", "pu_location_id", "total_amount", "fare_rank")


def trip_zone_fare_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_fare_rank(_trips(spark, data_dir))


TRIP_ZONE_FARE_RANK_SQL = """
SELECT trip_id, pu_location_id, total_amount,
       (RANK() OVER w + COUNT(*) OVER (PARTITION BY pu_location_id, total_amount) - 1 + RANK() OVER w) / 2.0 AS fare_rank
FROM taxi_trips WINDOW w AS (PARTITION BY pu_location_id ORDER BY total_amount DESC)
"""


def page(trips: DataFrame, a: int = 1000, b: int = 1100) -> DataFrame:
    """Rows at global positions a <= pos < b in pickup order (parallel, bucket-pruned)."""
    return ordering.rows_at_positions(
        trips.select("trip_id", PICKUP, "total_amount"), PICKUP_ORDER, a, b).select(
        "pos", "trip_id", PICKUP, "total_amount")


def trip_page_job(spark: SparkSession, data_dir: str, a: int = 1000, b: int = 1100) -> DataFrame:
    return page(_trips(spark, data_dir), a, b)


TRIP_PAGE_SQL = """
WITH r AS (SELECT ROW_NUMBER() OVER (ORDER BY tpep_pickup_datetime, trip_id) - 1 AS pos,
                  trip_id, tpep_pickup_datetime, total_amount FROM taxi_trips)
SELECT * FROM r WHERE pos >= 1000 AND pos < 1100
"""


def vendor_nth(trips: DataFrame, positions: Sequence[int] = (0, 1, -1)) -> DataFrame:
    """Per vendor, rows at requested positions in pickup order; negatives count from the end."""
    slim = trips.select("vendor_id", "trip_id", PICKUP)
    return group_nth(slim, ["vendor_id"], PICKUP_ORDER, positions).select(
        "vendor_id", "nth", "trip_id", PICKUP)


def trip_vendor_nth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_nth(_trips(spark, data_dir))


TRIP_VENDOR_NTH_SQL = """
WITH r AS (SELECT vendor_id, trip_id, tpep_pickup_datetime,
                  ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime, trip_id) - 1 AS pos,
                  COUNT(*) OVER (PARTITION BY vendor_id) AS n FROM taxi_trips),
w AS (SELECT * FROM (VALUES (0), (1), (-1)) t(nth))
SELECT vendor_id, nth::INT AS nth, trip_id, tpep_pickup_datetime FROM r JOIN w
  ON r.pos = CASE WHEN nth < 0 THEN n + nth ELSE nth END
"""


def zone_head_tail(trips: DataFrame, n: int = 5) -> DataFrame:
    """First and last n trips per zone; Spark cuts each group to n rows before the shuffle."""
    slim = trips.select("pu_location_id", "trip_id", PICKUP, "total_amount")
    return head_tail(slim, ["pu_location_id"], PICKUP_ORDER, n).select(
        "pu_location_id", "end", F.col("pos").cast("int"), "trip_id", PICKUP, "total_amount")


def trip_zone_head_tail_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return zone_head_tail(_trips(spark, data_dir), n)


TRIP_ZONE_HEAD_TAIL_SQL = """
WITH r AS (SELECT pu_location_id, trip_id, tpep_pickup_datetime, total_amount,
  ROW_NUMBER() OVER (PARTITION BY pu_location_id ORDER BY tpep_pickup_datetime, trip_id) - 1 AS h,
  ROW_NUMBER() OVER (PARTITION BY pu_location_id ORDER BY tpep_pickup_datetime DESC, trip_id DESC) - 1 AS t
  FROM taxi_trips)
SELECT pu_location_id, 'head' AS "end", h::INT AS pos, trip_id, tpep_pickup_datetime, total_amount FROM r WHERE h < 5
UNION ALL
SELECT pu_location_id, 'tail', t::INT, trip_id, tpep_pickup_datetime, total_amount FROM r WHERE t < 5
"""


def zone_arg_extreme(trips: DataFrame) -> DataFrame:
    """Per zone, pickup-order positions of the largest and smallest total (earliest on ties).

    A position is the count of zone rows ordered before the winning row, so no row
    numbering is needed (see ``aggregates.group_arg_extreme``).
    """
    slim = trips.select("pu_location_id", "trip_id", PICKUP, "total_amount")
    return group_arg_extreme(slim, ["pu_location_id"], PICKUP_ORDER, "total_amount")


def trip_zone_arg_extreme_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_arg_extreme(_trips(spark, data_dir))


TRIP_ZONE_ARG_EXTREME_SQL = """
WITH r AS (SELECT pu_location_id, total_amount,
  ROW_NUMBER() OVER (PARTITION BY pu_location_id ORDER BY tpep_pickup_datetime, trip_id) - 1 AS pos FROM taxi_trips),
e AS (SELECT *, MAX(total_amount) OVER (PARTITION BY pu_location_id) AS mx,
                MIN(total_amount) OVER (PARTITION BY pu_location_id) AS mn FROM r)
SELECT pu_location_id, MIN(pos) FILTER (WHERE total_amount = mx)::BIGINT AS arg_max,
       MIN(pos) FILTER (WHERE total_amount = mn)::BIGINT AS arg_min
FROM e GROUP BY 1
"""


def zone_distinct_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("passenger_count").alias("passenger_rows"),
        F.count_distinct("payment_type").alias("payment_kinds"),
        (F.count_distinct("payment_type")
         + F.max(F.col("payment_type").isNull().cast("long"))).alias("payment_kinds_with_null"))


def trip_zone_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_distinct_counts(_trips(spark, data_dir))


TRIP_ZONE_DISTINCT_COUNTS_SQL = """
SELECT pu_location_id, COUNT(*) AS rows, COUNT(passenger_count) AS passenger_rows,
       COUNT(DISTINCT payment_type) AS payment_kinds,
       COUNT(DISTINCT payment_type) + MAX(CASE WHEN payment_type IS NULL THEN 1 ELSE 0 END) AS payment_kinds_with_null
FROM taxi_trips GROUP BY 1
"""


def payment_first_seen(trips: DataFrame) -> DataFrame:
    """Distinct payment types (NULL included) in order of first appearance by pickup."""
    firsts = trips.groupBy("payment_type").agg(
        F.min(F.struct(F.col(PICKUP).alias("t"), F.col("trip_id").alias("i"))).alias("_f"))
    firsts = firsts.select("payment_type", F.col("_f.t").alias("first_pickup"),
                           F.col("_f.i").alias("_first_id"))
    placed = ordering.with_positions(firsts, [], ["first_pickup", "_first_id"], "seen_order")
    return placed.select("payment_type", "first_pickup",
                         F.col("seen_order").cast("int").alias("seen_order"))


def trip_payment_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_first_seen(_trips(spark, data_dir))


TRIP_PAYMENT_FIRST_SEEN_SQL = """
WITH f AS (SELECT payment_type, MIN(tpep_pickup_datetime) AS first_pickup,
                  arg_min(trip_id, (tpep_pickup_datetime, trip_id)) AS fid FROM taxi_trips GROUP BY 1)
SELECT payment_type, first_pickup, (ROW_NUMBER() OVER (ORDER BY first_pickup, fid) - 1)::INT AS seen_order FROM f
"""


def zone_totals_on_rows(trips: DataFrame) -> DataFrame:
    """Each trip with its zone's total amount and first observed pickup date.

    The zone summary is aggregated first (one row per zone) and joined back.
    """
    zones = trips.groupBy("pu_location_id").agg(
        F.sum("total_amount").alias("zone_total"),
        F.date_format(F.min(PICKUP), "yyyy-MM-dd").alias("zone_first_date"))
    return trips.select("trip_id", "pu_location_id").join(zones, "pu_location_id", "left") \
        .select("trip_id", "pu_location_id", "zone_total", "zone_first_date")


def trip_zone_totals_on_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_totals_on_rows(_trips(spark, data_dir))


TRIP_ZONE_TOTALS_ON_ROWS_SQL = """
SELECT trip_id, pu_location_id, SUM(total_amount) OVER (PARTITION BY pu_location_id) AS zone_total,
       strftime(MIN(tpep_pickup_datetime) OVER (PARTITION BY pu_location_id), '%Y-%m-%d') AS zone_first_date
FROM taxi_trips
"""


# ---------------------------------------------------------------- fills


def _fill_input(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "vendor_id", PICKUP, "passenger_count")


def trip_fill_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.fill_forward(_fill_input(_trips(spark, data_dir)), ["vendor_id"],
                                PICKUP_ORDER, "passenger_count")


TRIP_FILL_FORWARD_SQL = """
SELECT trip_id, vendor_id, tpep_pickup_datetime,
       LAST_VALUE(passenger_count IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime, trip_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passenger_count
FROM taxi_trips
"""


def trip_fill_backward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.fill_backward(_fill_input(_trips(spark, data_dir)), ["vendor_id"],
                                 PICKUP_ORDER, "passenger_count")


TRIP_FILL_BACKWARD_SQL = """
SELECT trip_id, vendor_id, tpep_pickup_datetime,
       FIRST_VALUE(passenger_count IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime, trip_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS passenger_count
FROM taxi_trips
"""


def trip_interpolate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.interpolate(_fill_input(_trips(spark, data_dir)), ["vendor_id"],
                               PICKUP_ORDER, "passenger_count")


TRIP_INTERPOLATE_SQL = """
WITH r AS (SELECT trip_id, vendor_id, tpep_pickup_datetime, passenger_count,
                  ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime, trip_id) - 1 AS p
           FROM taxi_trips),
k AS (SELECT *, CASE WHEN passenger_count IS NOT NULL THEN p END AS kp FROM r),
n AS (SELECT *,
   LAST_VALUE(kp IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
   FIRST_VALUE(kp IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1,
   LAST_VALUE(passenger_count IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
   FIRST_VALUE(passenger_count IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
   FROM k)
SELECT trip_id, vendor_id, tpep_pickup_datetime,
       CASE WHEN passenger_count IS NOT NULL THEN passenger_count::DOUBLE
            WHEN p0 IS NULL OR p1 IS NULL THEN NULL
            ELSE v0 + (v1 - v0) * (p - p0) / (p1 - p0) END AS passenger_count
FROM n
"""


# ---------------------------------------------------------------- lookups


def lookup_rows(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows for requested trip ids, in request order (request_pos, trip_id).

    Repeated requests return the rows again; re-sent trips return every copy.
    """
    return requests.join(trips, "trip_id", "inner").select(
        F.col("request_pos").cast("int"), "trip_id", PICKUP, "pu_location_id", "total_amount")


def request_table(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    """A request list as a table (request_pos, trip_id)."""
    return spark.createDataFrame([(i, int(t)) for i, t in enumerate(ids)],
                                 "request_pos int, trip_id long")


# ---------------------------------------------------------------- zones and sources


def activity_by_source(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Taxi pickups and delivery orders stacked into one keyed list, counted per zone/day."""
    taxi = trips.select(F.col("pu_location_id").alias("zone_id"), F.lit("taxi").alias("source"),
                        F.col(PICKUP).alias("ts"))
    deli = deliveries.select(F.col("pickup_zone_id").alias("zone_id"),
                             F.lit("delivery").alias("source"), F.col("created_at").alias("ts"))
    return taxi.unionByName(deli).groupBy(
        "zone_id", "source", F.to_date("ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("activities"))


def zone_activity_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_source(_trips(spark, data_dir),
                              read_table(spark, data_dir, "delivery_orders"))


ZONE_ACTIVITY_BY_SOURCE_SQL = """
SELECT zone_id, source, CAST(ts AS DATE) AS activity_date, COUNT(*) AS activities FROM (
  SELECT pu_location_id AS zone_id, 'taxi' AS source, tpep_pickup_datetime AS ts FROM taxi_trips
  UNION ALL
  SELECT pickup_zone_id, 'delivery', created_at FROM delivery_orders) GROUP BY ALL
"""


# ---------------------------------------------------------------- monthly load


def _month_table_schema():
    from pyspark.sql import types as T
    from sparkwrangle.sources.tables import SCHEMAS
    return T.StructType(SCHEMAS["taxi_trips"].fields + [T.StructField("pickup_date", T.DateType())])


def load_month(spark: SparkSession, raw_path: str, table_dir: str, quarantine_dir: str,
               month_start: str = DEFAULT_MONTH) -> DataFrame:
    """Validate one month of raw trips, quarantine bad rows, publish clean rows by day.

    Raw files are read under the declared schema. A row is valid when its pickup lies in
    the month and its dropoff is later; re-sent copies (same trip_id) are kept once.
    Clean rows are written, partitioned by pickup_date, as a new write-once run of the
    table and only then committed as the month's current version; invalid rows go to
    the quarantine table with a reason the same way. A rerun publishes a newer version
    of the month (no duplicates, nothing deleted) and a failed run is never visible.
    """
    from sparkwrangle.sources import versions
    from sparkwrangle.sources.tables import SCHEMAS

    raw = spark.read.schema(SCHEMAS["taxi_trips"]).parquet(raw_path)
    start, end = dt.month_range(month_start)
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    in_window = F.coalesce(dt.in_range(pickup, start, end), F.lit(False))
    ordered = F.coalesce(dropoff > pickup, F.lit(False))
    reason = (F.when(~in_window, F.lit("pickup outside the month"))
              .when(~ordered, F.lit("dropoff not after pickup")))
    tagged = raw.withColumn("reason", reason)
    part = f"month={month_start[:7]}"
    run = versions.new_run_id()
    versions.write_run(tagged.where(F.col("reason").isNotNull()), quarantine_dir, run)
    versions.commit(spark, quarantine_dir, part, run)
    clean = (tagged.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["trip_id"]).withColumn("pickup_date", F.to_date(PICKUP)))
    versions.write_run(clean, table_dir, run, ["pickup_date"])
    versions.commit(spark, table_dir, part, run)
    return read_month(spark, table_dir, month_start)


def read_month(spark: SparkSession, table_dir: str, month_start: str = DEFAULT_MONTH) -> DataFrame:
    """The current published version of one month of clean trips."""
    from sparkwrangle.sources import versions
    run = versions.latest_run(spark, table_dir, f"month={month_start[:7]}")
    if run is None:
        return spark.createDataFrame([], _month_table_schema())
    return spark.read.schema(_month_table_schema()).parquet(versions.run_path(table_dir, run))


def trip_month_load_job(spark: SparkSession, data_dir: str, month_start: str = DEFAULT_MONTH) -> DataFrame:
    from sparkwrangle.session import run_dir
    from sparkwrangle.sources.tables import table_path
    base = run_dir(spark, "trip_month_load")
    return load_month(spark, table_path(data_dir, "taxi_trips"), f"{base}/trips",
                      f"{base}/quarantine", month_start)


TRIP_MONTH_LOAD_SQL = """
SELECT DISTINCT ON (trip_id) *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
  AND tpep_dropoff_datetime > tpep_pickup_datetime
"""
