"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.tables import stored


def _star(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them; ``edges`` holds rows (u, v)."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(least, "u").select("u", "v", "m")
    if keep_smaller:
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    else:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre and to nothing else."""
    upper = edges.select(F.col("u").alias("node"), F.lit(1).alias("links"))
    ends = upper.union(edges.select(F.col("v").alias("node"), F.lit(0).alias("links")))
    ends = ends.groupBy("node").agg(F.sum("links").alias("links"), F.min("links").alias("least"))
    return ends.where("links > 1 or links = 1 and least = 0").count() == 0


def centres(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b) that are not the smallest of their component.

    The number of rounds grows with the logarithm of the longest chain.  A node with very
    many links is aggregated before the shuffle and joined as one row against its links.
    ``links`` is read several times, so pass a stored table.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_star(_star(both, keep_smaller=False), keep_smaller=True), "links")
        if _only_stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node."""
    found = centres(links)
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())
