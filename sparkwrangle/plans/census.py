"""Population workbooks given as spreadsheet rows (``census_sheet_rows``).

The age-band sheets are parsed into a long table by locating their header row through
its marker cell; the indicator sheets are transposed into one row per period.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.functions.numbers import floor_div
from sparkwrangle.functions.strings import clean_label
from sparkwrangle.session import run_dir
from sparkwrangle.sources.tables import read_table

HEADER_MARKER = "region"
BLOCKS = ["total", "male", "female"]
BANDS_PER_BLOCK = 21
INDICATORS = ["crude_birth_rate", "crude_death_rate", "natural_increase", "marriages_thousands"]

_LOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("region", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("band_no", T.IntegerType()), T.StructField("band", T.StringType()),
    T.StructField("population", T.LongType())])


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_sheet_rows")


def trim_space(c: Column) -> Column:
    """Trim white space and no-break spaces at both ends."""
    return F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", "")


def parse_count(c: Column) -> Column:
    """'1,234' -> 1234, '-' -> 0, empty -> NULL."""
    t = trim_space(c)
    return F.when(t == "-", F.lit(0).cast("long")).when(
        (t == "") | t.isNull(), F.lit(None).cast("long")).otherwise(
        F.regexp_replace(t, ",", "").cast("long"))


def load_age_bands(rows: DataFrame, sheet: str = "age_bands") -> DataFrame:
    """Long table (file, row, region, sex, band_no, band, population) of the age-band sheets.

    Per file, the header row is the row whose first cell is the marker; the row above it
    names the blocks. Both are a few cells per file and are joined back by file name.
    """
    sheet_rows = rows.where(F.col("sheet") == sheet)
    header = sheet_rows.where(trim_space(F.col("cells")[0]) == HEADER_MARKER).groupBy(
        "file_name").agg(F.min("row_no").alias("_hrow"))
    header_cells = sheet_rows.join(header, "file_name").where(
        F.col("row_no") == F.col("_hrow")).select("file_name", "_hrow", F.col("cells").alias("_hcells"))
    markers = sheet_rows.join(header, "file_name").where(
        F.col("row_no") == F.col("_hrow") - 1).select(
        "file_name", F.posexplode("cells").alias("_start", "_mark")).where(
        trim_space(F.col("_mark")).isin(*BLOCKS)).select(
        "file_name", "_start", trim_space(F.col("_mark")).alias("sex"))
    blocks = header_cells.join(markers, "file_name")
    data = sheet_rows.join(header, "file_name").where(
        (F.col("row_no") > F.col("_hrow")) &
        (F.coalesce(trim_space(F.col("cells")[0]), F.lit("")) != "")).select(
        "file_name", "row_no", "cells")
    per_block = data.join(blocks, "file_name").withColumn(
        "band_no", F.explode(F.sequence(F.lit(0), F.lit(BANDS_PER_BLOCK - 1))))
    idx = F.col("_start") + 1 + F.col("band_no")  # 0-based cell index of the band
    return per_block.select(
        "file_name", "row_no", trim_space(F.col("cells")[0]).alias("region"), "sex",
        F.col("band_no").cast("int"), trim_space(F.get(F.col("_hcells"), idx)).alias("band"),
        parse_count(F.get(F.col("cells"), idx)).alias("population"))


def census_sheet_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the age-band sheets, write the long table and read it back."""
    folder = run_dir(spark, "census_load")
    load_age_bands(_rows(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(_LOAD_SCHEMA).parquet(folder)


CENSUS_SHEET_LOAD_SQL = r"""
WITH s AS (SELECT * FROM census_sheet_rows WHERE sheet = 'age_bands'),
h AS (SELECT file_name, MIN(row_no) AS hrow FROM s
      WHERE regexp_replace(cells[1], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') = 'region' GROUP BY 1),
hc AS (SELECT s.file_name, s.cells AS hcells, hrow FROM s JOIN h ON s.file_name = h.file_name AND s.row_no = h.hrow),
m AS (SELECT s.file_name, u.i - 1 AS start, regexp_replace(u.v, '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS sex
      FROM s JOIN h ON s.file_name = h.file_name AND s.row_no = h.hrow - 1,
      LATERAL (SELECT unnest(s.cells) AS v, generate_subscripts(s.cells, 1) AS i) u),
d AS (SELECT s.file_name, s.row_no, s.cells FROM s JOIN h USING (file_name)
      WHERE s.row_no > h.hrow AND COALESCE(regexp_replace(s.cells[1], '^[\s\xa0]+|[\s\xa0]+$', '', 'g'), '') <> ''),
x AS (SELECT d.file_name, d.row_no, d.cells, hc.hcells, m.sex, m.start, b.band_no
      FROM d JOIN hc USING (file_name) JOIN m USING (file_name), range(0, 21) b(band_no)
      WHERE m.sex IN ('total', 'male', 'female')),
y AS (SELECT *, regexp_replace(cells[start + 2 + band_no], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS raw FROM x)
SELECT file_name, row_no, regexp_replace(cells[1], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS region, sex,
       band_no::INT AS band_no, regexp_replace(hcells[start + 2 + band_no], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS band,
       CASE WHEN raw = '-' THEN 0 WHEN raw = '' OR raw IS NULL THEN NULL ELSE replace(raw, ',', '')::BIGINT END AS population
FROM y
"""


def pyramid(long: DataFrame) -> DataFrame:
    """Male and female counts per region and band in thousands, the male side negated first."""
    mf = long.where(F.col("sex").isin("male", "female")).groupBy(
        "file_name", "row_no", "region", "band_no", "band").agg(
        F.max(F.when(F.col("sex") == "male", F.col("population"))).alias("_m"),
        F.max(F.when(F.col("sex") == "female", F.col("population"))).alias("_f"))
    return mf.select("file_name", "row_no", "region", "band_no", "band",
                     floor_div(-F.col("_m"), 1000).alias("male_k"),
                     floor_div(F.col("_f"), 1000).alias("female_k"))


def population_pyramid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pyramid(load_age_bands(_rows(spark, data_dir)))


POPULATION_PYRAMID_SQL = "WITH l AS (" + CENSUS_SHEET_LOAD_SQL + """)
SELECT file_name, row_no, region, band_no, band,
       floor(-MAX(population) FILTER (WHERE sex = 'male') / 1000)::BIGINT AS male_k,
       floor(MAX(population) FILTER (WHERE sex = 'female') / 1000)::BIGINT AS female_k
FROM l WHERE sex IN ('male', 'female') GROUP BY ALL
"""


def indicator_transpose(rows: DataFrame, labels: Sequence[str] = INDICATORS,
                        sheet: str = "indicators") -> DataFrame:
    """One row per (file, period) with one double column per cleaned indicator label."""
    s = rows.where(F.col("sheet") == sheet)
    periods = s.where(F.col("row_no") == 0).select(
        "file_name", F.posexplode("cells").alias("_i", "_period")).where(F.col("_i") > 0)
    values = s.where(F.col("row_no") > 0).select(
        "file_name", clean_label(F.col("cells")[0]).alias("_label"),
        F.posexplode("cells").alias("_i", "_v")).where(F.col("_i") > 0)
    joined = values.join(periods, ["file_name", "_i"])
    value = F.when(trim_space(F.col("_v")) == "", F.lit(None)).otherwise(
        trim_space(F.col("_v"))).cast("double")
    return (joined.groupBy("file_name", trim_space(F.col("_period")).cast("int").alias("period"))
            .pivot("_label", list(labels)).agg(F.first(value, ignorenulls=True))
            .select("file_name", "period", *[F.col(c).cast("double") for c in labels]))


def census_indicator_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_transpose(_rows(spark, data_dir))


CENSUS_INDICATOR_TRANSPOSE_SQL = r"""
WITH s AS (SELECT * FROM census_sheet_rows WHERE sheet = 'indicators'),
p AS (SELECT file_name, u.v AS period, u.i AS i FROM s,
      LATERAL (SELECT unnest(cells) AS v, generate_subscripts(cells, 1) AS i) u WHERE row_no = 0 AND u.i > 1),
v AS (SELECT file_name,
             regexp_replace(regexp_replace(lower(replace(cells[1], '\xa0', ' ')), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g') AS label,
             u.v AS value, u.i AS i FROM s,
      LATERAL (SELECT unnest(cells) AS v, generate_subscripts(cells, 1) AS i) u WHERE row_no > 0 AND u.i > 1)
SELECT p.file_name, trim(p.period)::INT AS period,
       MAX(CASE WHEN label = 'crude_birth_rate' THEN NULLIF(trim(value), '')::DOUBLE END) AS crude_birth_rate,
       MAX(CASE WHEN label = 'crude_death_rate' THEN NULLIF(trim(value), '')::DOUBLE END) AS crude_death_rate,
       MAX(CASE WHEN label = 'natural_increase' THEN NULLIF(trim(value), '')::DOUBLE END) AS natural_increase,
       MAX(CASE WHEN label = 'marriages_thousands' THEN NULLIF(trim(value), '')::DOUBLE END) AS marriages_thousands
FROM p JOIN v ON p.file_name = v.file_name AND p.i = v.i GROUP BY 1, 2
"""


def median_age_band(long: DataFrame) -> DataFrame:
    """Per region row, the first age band at which half of its residents are counted."""
    counts = long.where(F.col("sex") == "total").groupBy("file_name", "row_no", "region").agg(
        F.array_sort(F.collect_list(F.struct("band_no", "band", F.coalesce("population", F.lit(0)).alias("n")))).alias("b"))
    total = F.aggregate("b", F.lit(0).cast("long"), lambda a, x: a + x.n)
    running = F.transform("b", lambda x: F.struct(x.band_no.alias("band_no"), x.band.alias("band"), F.aggregate(
        F.filter("b", lambda y: y.band_no <= x.band_no), F.lit(0).cast("long"), lambda a, y: a + y.n).alias("n")))
    half = F.filter(running, lambda x: 2 * x.n >= F.col("population"))
    return counts.withColumn("population", total).withColumn(
        "_m", F.when(F.col("population") > 0, F.get(half, 0))).select(
        "file_name", "row_no", "region", "population", F.col("_m.band_no").alias("median_band_no"),
        F.col("_m.band").alias("median_band"))


def census_median_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_age_band(load_age_bands(_rows(spark, data_dir)))


CENSUS_MEDIAN_AGE_BAND_SQL = f"""
WITH l AS (SELECT * FROM ({CENSUS_SHEET_LOAD_SQL}) WHERE sex = 'total'),
r AS (SELECT *, SUM(COALESCE(population, 0)) OVER (PARTITION BY file_name, row_no ORDER BY band_no) AS upto,
             SUM(COALESCE(population, 0)) OVER (PARTITION BY file_name, row_no) AS total FROM l)
SELECT file_name, row_no, ANY_VALUE(region) AS region, ANY_VALUE(total)::BIGINT AS population,
       MIN(band_no) FILTER (WHERE 2 * upto >= total AND total > 0) AS median_band_no,
       arg_min(band, band_no) FILTER (WHERE 2 * upto >= total AND total > 0) AS median_band
FROM r GROUP BY 1, 2
"""


def dependency_ratio(long: DataFrame, first: str = "15-19", last: str = "60-64") -> DataFrame:
    """Children and elderly people per hundred people of working age, the bands from ``first`` to ``last``."""
    bands = long.where(F.col("sex") == "total").groupBy("file_name", "row_no", "region").agg(
        F.min(F.when(F.col("band") == first, F.col("band_no"))).alias("_lo"),
        F.max(F.when(F.col("band") == last, F.col("band_no"))).alias("_hi"),
        F.collect_list(F.struct("band_no", F.coalesce("population", F.lit(0)).cast("long").alias("n"))).alias("_b"))

    def people(wanted):
        return F.aggregate(F.filter("_b", wanted), F.lit(0).cast("long"), lambda a, x: a + x.n)

    return bands.select(
        "file_name", "row_no", "region", people(lambda x: x.band_no < F.col("_lo")).alias("young"),
        people(lambda x: x.band_no.between(F.col("_lo"), F.col("_hi"))).alias("working"),
        people(lambda x: x.band_no > F.col("_hi")).alias("old")).withColumn(
        "ratio", F.when(F.col("working") != 0, 100 * (F.col("young") + F.col("old")) / F.col("working")))


def census_dependency_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependency_ratio(load_age_bands(_rows(spark, data_dir)))


CENSUS_DEPENDENCY_RATIO_SQL = f"""
WITH l AS (SELECT * FROM ({CENSUS_SHEET_LOAD_SQL}) WHERE sex = 'total'),
b AS (SELECT *, MIN(band_no) FILTER (WHERE band = '15-19') OVER w AS lo, MAX(band_no) FILTER (WHERE band = '60-64') OVER w AS hi
      FROM l WINDOW w AS (PARTITION BY file_name, row_no)),
s AS (SELECT file_name, row_no, region, COALESCE(SUM(population) FILTER (WHERE band_no < lo), 0)::BIGINT AS young,
             COALESCE(SUM(population) FILTER (WHERE band_no BETWEEN lo AND hi), 0)::BIGINT AS working,
             COALESCE(SUM(population) FILTER (WHERE band_no > hi), 0)::BIGINT AS old FROM b GROUP BY 1, 2, 3)
SELECT *, CASE WHEN working <> 0 THEN 100 * (young + old) / working END AS ratio FROM s
"""
