"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges (a, b)``; nodes can be of any type with an order.

    ``component`` is the smallest node reachable.  Alternates large-star and
    small-star steps: each links a node's neighbours to the smallest node seen,
    until all edges point at their component's smallest node.  The number of
    steps grows with the logarithm of the graph's size.  Smallest neighbours
    are stored before they are joined, so that adaptive execution can split
    the join of a node that has very many edges.
    """
    edges = stored(_downward(edges), "component-edges")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "component-min")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_downward(large), "component-edges")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "component-min")
        small = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = stored(_downward(small), "component-edges")
    tops = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node; loops are left out."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
