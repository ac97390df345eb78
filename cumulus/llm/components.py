"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cumulus.llm.storage import stored


def _pointed(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest of them."""
    if both_ways:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = edges.join(least, "a")
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
    return out.where("a != b").distinct()


def _digest(edges: DataFrame) -> Row:
    """Equal for equal sets of edges."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its edges reach, for nodes that are not roots.

    ``edges`` has two columns of integers, a and b. Long chains shrink by half in each turn, and no
    node's neighbours are ever gathered in one place.
    """
    # A turn reads its edges several times. Stored, they keep the plan of how they were found out of its own.
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _digest(edges)
    while now != before:
        edges = stored(_pointed(stored(_pointed(edges, True)), False))
        before, now = now, _digest(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
