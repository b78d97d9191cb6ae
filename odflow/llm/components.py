"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.stage import stored


def _point_to_least(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Link each node's neighbours to the node's least neighbour (or to the node itself, if that is less)."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_own:
        moved = moved.union(least.where("a <> m").select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points to one other node at most, which itself points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out > 1 OR out + in > 1").isEmpty()


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component`` (its smallest node).

    Alternates two star steps until only stars are left, which takes about log(size) rounds. Each step
    only takes minima per node, so a node with very many links is one partial row per task. Links
    with a null end and self-links are ignored; an empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "a")
        large = large.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = stored(_point_to_least(large, keep_own=True), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b"))).distinct()
