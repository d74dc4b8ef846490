"""Connected components of an edge table, as joins and grouped minimums.

Each pass points a node's larger neighbours, then its smaller ones, at the
smallest node next to it (the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014).  The edges turn
into stars around each component's smallest node after a few passes.  A node's
neighbours are never gathered: a hub costs one grouped minimum with map-side
combining and one join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for each node with an edge to another node;
    ``component`` is the smallest node reachable.

    ``a`` and ``b`` may be of any ordered type.  Edges with a null end, loops
    and repeats have no effect; an empty table gives an empty result.
    """
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().transform(stored))
    while not _all_stars(links):
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("near")).select(
            F.col("node").alias("low"), F.least("node", "near").alias("least"))
        links = links.join(least, "low").select("high", F.col("least").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        pointed = links.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*")
        links = pointed.where("high != low").distinct().transform(stored)
    return links.toDF("node", "component").union(links.select("low", "low").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("e")).select("e.*")
    degree = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return degree.where("down > 1 OR (down = 1 AND up = 1)").isEmpty()
