"""Jobs over applicant exam scores (``exam_scores``): totals, shares, modes, melts, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions import strings
from sparkwrangle.operators import summaries
from sparkwrangle.operators.columns import row_mean, row_modes
from sparkwrangle.sources.tables import read_table

SUBJECTS = ["korean", "english", "math", "science", "social"]
SCORE_COLUMNS = [f"score_{s}" for s in SUBJECTS]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def class_totals(scores: DataFrame, minimum: float = 80.0) -> DataFrame:
    """Math plus English total and mean per student; keep means >= minimum; sum per class."""
    m, e = F.col("score_math"), F.col("score_english")
    derived = scores.withColumns({"total": m + e, "mean": row_mean([m, e])})
    kept = derived.where(F.col("mean") >= minimum)
    return kept.groupBy("class_name").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total_sum"),
        F.sum("mean").alias("mean_sum"))


def exam_class_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_totals(_scores(spark, data_dir))


EXAM_CLASS_TOTALS_SQL = """
WITH d AS (SELECT class_name, score_math + score_english AS total,
                  (COALESCE(score_math, 0) + COALESCE(score_english, 0))::DOUBLE
                  / NULLIF((score_math IS NOT NULL)::INT + (score_english IS NOT NULL)::INT, 0) AS mean
           FROM exam_scores)
SELECT class_name, COALESCE(SUM(total), 0)::BIGINT AS total_sum, SUM(mean) AS mean_sum FROM d WHERE mean >= 80 GROUP BY 1
"""


def json_records(scores: DataFrame) -> DataFrame:
    """Each row as one JSON object, keys in table order, NULLs written as null."""
    record = F.to_json(F.struct(*[F.col(c) for c in scores.columns]),
                       {"ignoreNullFields": "false"})
    return scores.select("student_id", record.alias("record"))


def exam_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_records(_scores(spark, data_dir))


def language_counts(scores: DataFrame, keep_null: bool = False) -> DataFrame:
    counts = scores.groupBy("sw_language").agg(F.count(F.lit(1)).alias("applicants"))
    return counts if keep_null else counts.where(F.col("sw_language").isNotNull())


def exam_language_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_counts(_scores(spark, data_dir))


EXAM_LANGUAGE_COUNTS_SQL = """
SELECT sw_language, COUNT(*) AS applicants FROM exam_scores WHERE sw_language IS NOT NULL GROUP BY 1
"""


def name_cases(scores: DataFrame, prefix: str = "M") -> DataFrame:
    name = F.col("student_name")
    cap = strings.capitalize(name)
    return scores.select(
        "student_id", cap.alias("capitalized"), strings.title_case(name).alias("title"),
        strings.swap_case(name).alias("swapped"), cap.startswith(prefix).alias("starts_with_prefix"))


def exam_name_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_cases(_scores(spark, data_dir))


def row_stats(scores: DataFrame) -> DataFrame:
    """Per student: count and mean of present scores, and every most frequent score."""
    cols = [F.col(c) for c in SCORE_COLUMNS]
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return scores.select(
        "student_id", present.alias("scores_present"), row_mean(cols).alias("score_mean"),
        F.coalesce(row_modes(cols), F.array().cast("array<bigint>")).alias("row_modes"))


def exam_row_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_stats(_scores(spark, data_dir))


def school_class_share(scores: DataFrame) -> DataFrame:
    """Ring-chart shares: schools of all applicants, and (school, class) pairs of all."""
    total = scores.select(F.count(F.lit(1))).scalar()
    schools = scores.groupBy("school").agg(F.count(F.lit(1)).alias("students")).select(
        F.lit("school").alias("level"), "school", F.lit(None).cast("string").alias("class_name"),
        "students")
    classes = scores.groupBy("school", "class_name").agg(
        F.count(F.lit(1)).alias("students")).select(
        F.lit("class").alias("level"), "school", "class_name", "students")
    return schools.unionByName(classes).withColumn("share", F.col("students") / total)


def exam_school_class_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_class_share(_scores(spark, data_dir))


EXAM_SCHOOL_CLASS_SHARE_SQL = """
SELECT 'school' AS level, school, NULL::VARCHAR AS class_name, COUNT(*) AS students,
       COUNT(*) / (SELECT COUNT(*) FROM exam_scores)::DOUBLE AS share FROM exam_scores GROUP BY school
UNION ALL
SELECT 'class', school, class_name, COUNT(*), COUNT(*) / (SELECT COUNT(*) FROM exam_scores)::DOUBLE
FROM exam_scores GROUP BY school, class_name
"""


def school_share(scores: DataFrame) -> DataFrame:
    return summaries.category_share(scores, "school", "students")


def exam_school_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_share(_scores(spark, data_dir))


EXAM_SCHOOL_SHARE_SQL = """
WITH c AS (SELECT school, COUNT(*) AS students FROM exam_scores GROUP BY 1),
p AS (SELECT school, students, round_even(100.0 * students / (SELECT COUNT(*) FROM exam_scores), 1) AS percent FROM c)
SELECT school, students, percent, CASE WHEN percent >= 10 THEN printf('%.1f', percent) || '%' ELSE '' END AS label FROM p
"""


def score_melt(scores: DataFrame) -> DataFrame:
    return scores.unpivot(["student_id"], SCORE_COLUMNS, "variable", "value")


def exam_score_melt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_melt(_scores(spark, data_dir))


EXAM_SCORE_MELT_SQL = "\nUNION ALL\n".join(
    f"SELECT student_id, '{c}' AS variable, {c} AS value FROM exam_scores" for c in SCORE_COLUMNS)


def subject_modes(scores: DataFrame) -> DataFrame:
    """Every most frequent value per score column, ties kept in ascending order.

    Values are counted first; the windows then run over (subject, distinct value) rows.
    """
    long = score_melt(scores).where(F.col("value").isNotNull())
    counts = long.groupBy(F.col("variable").alias("subject"), "value").agg(
        F.count(F.lit(1)).alias("freq"))
    top = counts.withColumn("_top", F.max("freq").over(Window.partitionBy("subject"))) \
                .where(F.col("freq") == F.col("_top"))
    return top.withColumn("mode_rank", (F.row_number().over(
        Window.partitionBy("subject").orderBy("value")) - 1).cast("int")).select(
        "subject", "mode_rank", "value", "freq")


def exam_subject_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_modes(_scores(spark, data_dir))


EXAM_SUBJECT_MODES_SQL = """
WITH l AS (UNPIVOT (SELECT score_korean, score_english, score_math, score_science, score_social FROM exam_scores)
           ON COLUMNS(*) INTO NAME subject VALUE value),
c AS (SELECT subject, value, COUNT(*) AS freq FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, MAX(freq) OVER (PARTITION BY subject) AS top FROM c)
SELECT subject, (ROW_NUMBER() OVER (PARTITION BY subject ORDER BY value) - 1)::INT AS mode_rank, value, freq
FROM t WHERE freq = top
"""


def subject_stacks(scores: DataFrame) -> DataFrame:
    """Per school the mean of each subject and the stacked base where its bar starts."""
    means = scores.groupBy("school").agg(*[
        F.avg(f"score_{s}").alias(s) for s in SUBJECTS])
    long = means.unpivot(["school"], SUBJECTS, "subject", "mean_score")
    order = F.array_position(F.array(*[F.lit(s) for s in SUBJECTS]), F.col("subject"))
    w = Window.partitionBy("school").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return long.withColumn("base", F.coalesce(
        F.sum(F.coalesce(F.col("mean_score"), F.lit(0.0))).over(w), F.lit(0.0)))


def exam_subject_stacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_stacks(_scores(spark, data_dir))


EXAM_SUBJECT_STACKS_SQL = """
WITH m AS (SELECT school, AVG(score_korean) AS korean, AVG(score_english) AS english, AVG(score_math) AS math,
                  AVG(score_science) AS science, AVG(score_social) AS social FROM exam_scores GROUP BY 1),
l AS (SELECT school, 'korean' AS subject, korean AS mean_score FROM m UNION ALL
      SELECT school, 'english', english FROM m UNION ALL SELECT school, 'math', math FROM m UNION ALL
      SELECT school, 'science', science FROM m UNION ALL SELECT school, 'social', social FROM m)
SELECT school, subject, mean_score,
       COALESCE(SUM(COALESCE(mean_score, 0)) OVER (PARTITION BY school ORDER BY
         list_position(['korean', 'english', 'math', 'science', 'social'], subject)
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
FROM l
"""


def complete_applicants(scores: DataFrame) -> DataFrame:
    """Drop applicants without name, class or any score; fill other gaps with column means or 'unknown'."""
    usable = scores.where(F.col("student_name").isNotNull() & F.col("class_name").isNotNull() &
                          F.coalesce(*SCORE_COLUMNS).isNotNull())
    numbers = ["height_cm", *SCORE_COLUMNS]
    means = usable.agg(F.struct(*[F.avg(c).alias(c) for c in numbers]).alias("means")).scalar()
    return (usable.withColumn("_means", means)
            .withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_means.{c}")) for c in numbers})
            .withColumn("sw_language", F.coalesce("sw_language", F.lit("unknown"))).drop("_means"))


def exam_applicants_complete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_applicants(_scores(spark, data_dir))


EXAM_APPLICANTS_COMPLETE_SQL = f"""
WITH u AS (SELECT * FROM exam_scores WHERE student_name IS NOT NULL AND class_name IS NOT NULL
           AND COALESCE({', '.join(SCORE_COLUMNS)}) IS NOT NULL)
SELECT student_id, applicant_no, student_name, school, class_name,
       {', '.join(f'COALESCE({c}, AVG({c}) OVER ())::DOUBLE AS {c}' for c in ['height_cm', *SCORE_COLUMNS])},
       COALESCE(sw_language, 'unknown') AS sw_language FROM u
"""
