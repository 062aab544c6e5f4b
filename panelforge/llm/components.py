"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.staging import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang every neighbour (the larger ones, or the smaller ones) on the node's least neighbour."""
    both = edges.union(edges.select("b", "a"))
    if not large:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
    hung = both.join(least, "a")
    moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")) if large else hung.select("b", "top").union(least.select("a", "top")).toDF("a", "b")
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; edges has two columns of long ids.

    A component is named by its least node. Every step is a grouping and a join of the edges, so a
    node with very many edges is combined before it is shuffled. Steps are staged: the loop ends
    when the edges no longer change, usually within a few rounds.
    """
    edges = staged(edges.toDF("a", "b").where("a != b").distinct(), "components")
    seen = None
    while True:
        edges = staged(_star(_star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = now
