"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) edges that isn't itself the smallest of its
    component; ``component`` is that smallest node. Loops and repeated edges don't matter.

    A node with very many neighbours is reduced before it is shuffled and joined back, so
    its rows can be split over tasks."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        parents = edges.groupBy(F.col("a").alias("child")).count()
        deeper = edges.join(parents, F.col("b") == F.col("child"), "left_semi")
        if parents.filter("count > 1").isEmpty() and deeper.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
