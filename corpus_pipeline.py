"""Turns a table of documents into token ids for training a language model.

Each stage works on all that the one before it kept:

1. documents without a recognised language go;
2. lines that recur across a source are cut out of the texts;
3. of each class of near-duplicate documents one stays;
4. documents that hold a benchmark passage go;
5. the texts are encoded, and decoded again to prove that nothing was lost.

Tables and results live in folders that all machines share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.bpe_automaton import with_token_ids
from sparkwrangle.llm.decontamination import without_leaks
from sparkwrangle.llm.language_id import UNKNOWN, train_on, with_language
from sparkwrangle.llm.line_dedup import without_boilerplate_lines
from sparkwrangle.llm.near_duplicates import without_near_duplicates
from sparkwrangle.llm.storage import stored
from sparkwrangle.sources.tables import read_table

#: Mean probability below which a text is taken to be in none of the known languages.
MIN_LANGUAGE_SCORE = 0.5


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    known = with_language(docs, train_on(docs), to="__language", score="__score")
    return known.where((F.col("__language") != UNKNOWN) & (F.col("__score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out the lines that recur across a source."""
    return without_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids, their number, and whether they decode to the same text."""
    return with_token_ids(docs, decoded="__decoded").withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "exact": F.col("__decoded") == F.coalesce("text", F.lit(""))}).drop("__decoded")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
