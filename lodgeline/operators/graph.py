"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.session import checkpoint_root


def _smallest(pairs: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its partners; combined before the shuffle."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = _smallest(edges)
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges(u, v), component being the smallest node reachable.

    Alternates large-star and small-star steps, which contract long chains in few passes; each pass is
    written to the checkpoint folder. The pass that leaves all edges as they were is the last: then every
    node hangs on its component's smallest node. Nodes whose only edges are loops or null are left out.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    current, state = ordered.distinct().checkpoint(), None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
