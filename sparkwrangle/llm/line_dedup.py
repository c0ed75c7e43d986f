"""Removal of lines that recur across the pages of a site.

A line is boilerplate on a site if more than a given share of the site's different pages
hold it. Copies of a page, also with small edits, count as one page, so that a page copied
many times keeps its lines. Everything here is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.page_copies import copy_groups, with_marks, with_page
from sparkwrangle.llm.storage import stored
from sparkwrangle.sources.tables import read_table


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def boilerplate_lines(pages: DataFrame, max_share: float = 0.05, min_pages: int = 3, site: str = "source",
                      text: str = "text") -> DataFrame:
    """One row per site with the hashes of its boilerplate lines.

    A site has fewer than (lines per page / ``max_share``) of them, however many pages it has.
    """
    texts = with_marks(pages.select(F.col(site).alias("site"), F.col(text).alias("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(" \t\r")) != "")
    contents = stored(texts.select("site", F.xxhash64("text").alias("content"), "marks",
                                   F.array_distinct(F.transform(lines, _key)).alias("lines"))
                      .groupBy("site", "content").agg(F.any_value("marks").alias("marks"), F.any_value("lines").alias("lines")),
                      "page_lines")
    contents = with_page(contents, stored(copy_groups(contents), "copy_groups"))
    totals = contents.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    lines = (contents.select("site", "page", F.explode("lines").alias("line")).distinct()
             .groupBy("site", "line").agg(F.count("*").alias("with_line"))
             .where(F.col("with_line") >= min_pages))
    return (lines.alias("l").join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
            .where(F.col("with_line") > max_share * F.col("pages"))
            .groupBy(F.col("l.site").alias("site")).agg(F.collect_list("line").alias("dropped")))


def without_boilerplate_lines(pages: DataFrame, max_share: float = 0.05, min_pages: int = 3, site: str = "source",
                              text: str = "text", count: str | None = None) -> DataFrame:
    """Drop each site's boilerplate lines from the texts; all rows and other columns stay.

    Pages without a site form one site. A null text stays null; one that is all boilerplate
    becomes empty. ``count`` names a column for the number of lines dropped from each text.
    """
    drops = stored(boilerplate_lines(pages, max_share, min_pages, site, text), "boilerplate_lines")
    drops = drops.select(F.struct("site", "dropped").alias("__boilerplate"))  # one name that can't clash
    joined = pages.join(drops, pages[site].eqNullSafe(F.col("__boilerplate.site")), "left")
    lines = F.split(text, "\n")
    keys = F.col("__boilerplate.dropped")
    kept = F.when(keys.isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains(keys, _key(x))))
    new = {text: F.when(keys.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))}
    if count:
        new[count] = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long")
    return joined.withColumns(new).select(*pages.columns, *([count] if count and count not in pages.columns else []))


def document_line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across its source, and how many were dropped."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate_lines(documents, count="n_dropped")
