"""Connected components of an edge list, in a logarithmic number of rounds.

Alternating star contraction: one step hangs every neighbour of a node under the
smallest node it can see, the other flattens the chains this leaves. Chains halve
in length each round, so even a long path settles quickly. A hub node is only ever
joined and min-aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlog.context import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where(F.col("parent") > F.col("node")).join(lowest, "node").select(
        F.col("parent").alias("node"), F.col("low").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("parent").alias("low"))
    moved = edges.join(lowest, "node").where(F.col("parent") > F.col("low")).select(
        F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.unionByName(lowest.withColumnRenamed("low", "parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges``: two columns of one orderable type, in either direction, repeats and loops allowed.

    Returns ``node, component`` for every node that has an edge to another node;
    ``component`` is the smallest node of its component. Edges with a NULL end are ignored.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns[:2])
    edges = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    edges = stored(edges.distinct())
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct())
        parents = edges.select(F.col("parent").alias("node")).distinct()
        if edges.join(parents, "node", "left_semi").isEmpty():  # every parent is a root: each tree is a flat star
            break
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")
