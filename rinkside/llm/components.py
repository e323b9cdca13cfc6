"""Connected components of a stored table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of ``links`` (a, b) can reach.

    A node that is itself the smallest of its component has no row.

    Alternates between hanging every node's larger neighbours, then its
    smaller ones, on the smallest node of its neighbourhood, until the links
    are stars. Each step is a minimum by node and a join, so a node with very
    many links is no burden, and the number of steps grows with the logarithm
    of the largest component. ``links`` is read more than once: pass a stored
    table.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = saved(smaller.select("col.a", "col.b").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs once on a smaller one or has others hanging on it, never both."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))))
    roles = ends.groupBy("col.node").agg(F.sum("col.hangs").alias("hangs"), F.max("col.holds").alias("holds"))
    return roles.where("hangs + holds > 1").isEmpty()
