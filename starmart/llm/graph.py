"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _pointed(links: DataFrame, both_ways: bool) -> DataFrame:
    """Every neighbour of a node (all of them, or the smaller ones and the node itself) linked to the
    smallest of the node's neighbourhood."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("__least"))
    kept = near.where("b > a") if both_ways else near.unionByName(links.select("a", F.col("a").alias("b")).distinct())
    return kept.join(least, "a").select(F.col("b").alias("a"), F.col("__least").alias("b")).where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node points to one other node that points nowhere itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("points")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("points")))
    roles = ends.groupBy("node").agg(F.sum("points").alias("points"), F.min("points").alias("least"))
    return roles.where("points > 1 OR (points = 1 AND least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round points nodes to their smallest neighbour, first from above, then from below. The number
    of rounds grows with the logarithm of the longest path; every round is a few shuffles of the links
    left, in which a node of many links meets one row of its minimum and can be split. Null links and
    links of a node to itself are left out.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _settled(links):
        links = stored(_pointed(_pointed(links, True), False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
