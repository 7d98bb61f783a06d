"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from contrail.llm.text import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger``, those are the neighbours above the node, else the node and
    its neighbours below.  Neither step changes what is connected.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.filter("b < a")
    lowest = near.groupBy("a").agg(F.min("b").alias("low"))
    if larger:
        lowest = lowest.withColumn("low", F.least("a", "low"))
        moved = near.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node reachable.

    ``edges`` has bigint columns ``a`` and ``b``.  Two alternating steps turn
    each component into a star around its smallest node, in a number of turns that
    grows with the logarithm of its size.  A node with very many neighbours only
    meets its own minimum in a join, whose large partitions Spark can split.
    """
    edges = saved(edges.filter("a <> b").select("a", "b"))
    state = None
    while True:
        edges = saved(_star(_star(edges, larger=True), larger=False))
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
