"""Near copies among the pages of a site, so that a page copied with small edits counts as one.

A page has up to four marks, each a hash of the four least of its word triples in one
quarter of the hash range. Small edits leave most marks as they are. Pages share a group if
they share the mark that most pages of the site have; a page that is for the most part the
same as others counts as their copy. Everything here is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 4
TRIPLES = 4


def with_marks(pages: DataFrame, text: str = "text", to: str = "marks") -> DataFrame:
    """Add the marks of each text. One of a few words has none."""
    def least(quarter):
        return F.slice(F.filter("__triples", lambda x: x.bitwiseAND(F.lit(MARKS - 1)) == quarter), 1, TRIPLES)

    triples = F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)))
    parts = F.filter(F.array(*[least(k) for k in range(MARKS)]), lambda x: F.size(x) == TRIPLES)
    return (pages.withColumn("__words", F.split(F.translate(text, "\n\r\t", "   "), " "))
            .withColumn("__triples", F.sort_array(F.array_distinct(triples)))
            .withColumn(to, F.transform(parts, lambda x: F.xxhash64(x))).drop("__words", "__triples"))


def copy_groups(pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``site, common``: the marks that more than a given share of a site's pages have, the most frequent first.

    ``pages`` has ``site`` and ``marks``, and one row per different text. A site has at most
    (``MARKS`` / ``min_share``) such marks, however many pages it has.
    """
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    shared = (pages.select("site", F.explode("marks").alias("mark")).groupBy("site", "mark").agg(F.count("*").alias("n"))
              .where("n > 1"))
    return (shared.alias("s").join(totals.alias("t"), F.col("s.site").eqNullSafe(F.col("t.site")))
            .where(F.col("n") > min_share * F.col("pages"))
            .groupBy(F.col("s.site").alias("site")).agg(F.sort_array(F.collect_list(F.struct("n", "mark")), asc=False).alias("common"))
            .select("site", F.col("common.mark").alias("common")))


def with_page(pages: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``page``: the same number for all near copies of a page, else the page's own ``content``."""
    groups = groups.select(F.col("site").alias("__site"), "common")
    joined = pages.join(groups, F.col("site").eqNullSafe(F.col("__site")), "left")
    first = F.get(F.array_intersect("common", "marks"), F.lit(0))
    return joined.withColumn("page", F.coalesce(first, "content")).drop("__site", "common")
