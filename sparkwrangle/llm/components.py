"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.storage import stored


def _pointed_at_least(edges: DataFrame, only_up: bool) -> DataFrame:
    """Point each node's neighbours (``only_up``: the greater ones) to the least node near it."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    joined = edges.join(least, F.col("a") == F.col("u"))
    if only_up:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select(F.col("u").alias("a"), F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its least node.

    Each round hangs the greater neighbours of every node, then the smaller ones, below the
    least neighbour, until all components are stars. The rounds grow with the logarithm of the
    longest path, and no node's neighbours are gathered in one place. Null ends are ignored.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "component_edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        up = _pointed_at_least(both, only_up=True)
        down = up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        edges = stored(_pointed_at_least(down, only_up=False).where("a != b").distinct(), "component_edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b")).distinct()
