"""Connected components of a graph held in a DataFrame, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.stored import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Orient every edge from the larger node to the smaller one, each once."""
    return edges.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).where("node != other").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node").where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another node; root is the least node
    of its component.

    ``edges`` has two columns of one orderable type; loops, repeats and either direction are
    allowed, and rows with a NULL end are ignored.  The number of passes grows with the
    logarithm of the longest path.  Nodes of very high degree are safe: minima combine before
    the shuffle and the joins can be split.
    """
    node, other = edges.columns
    current = stored(_towards_least(edges.select(F.col(node).alias("node"), F.col(other).alias("other")).dropna()), "components")
    while True:
        # Finished when all edges point at roots and no node has two of them.
        chained = current.join(current.select(F.col("node").alias("other")).distinct(), "other", "left_semi")
        forked = current.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if chained.select("node").union(forked.select("node")).isEmpty():
            break
        current = stored(_towards_least(_small_star(_towards_least(_large_star(current)))), "components")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return current.select("node", F.col("other").alias("root")).union(roots)
