"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import cut_lineage


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with the least vertex among ``a`` and its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(least, "a").withColumn("low", F.least("a", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return (_least_neighbour(both).where("b > a and b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    downward = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    linked = _least_neighbour(downward)
    return (linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every vertex that has an edge; the root is the least vertex.

    Takes edges ``(a, b)`` of distinct orderable ids, in any direction and
    with repeats.  Alternates the large-star and small-star steps, which
    end with every vertex tied to the least one of its component after a
    number of passes that grows with the logarithm of the longest path.
    Each pass is checkpointed and no vertex list reaches the driver.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        edges = cut_lineage(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
