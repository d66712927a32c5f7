"""Connected components of a graph that may have very large hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its least node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    least neighbour, then its smaller ones.  Both need only a minimum per node and a join,
    so no node's neighbours ever have to meet in one task.  Repeated edges and loops do no
    harm.  The number of rounds grows with the logarithm of the graph's size.
    """
    # v < u in every stored edge
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    now, before = stored(now, "components"), None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").where("v > u")
        large = large.select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u > v")
        now = stored(small.unionByName(least.select("u", F.col("least").alias("v"))).distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
