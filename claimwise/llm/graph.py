"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links; the component is its smallest node.

    Each round hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours, until only stars around the smallest nodes are left.
    Rounds grow with the logarithm of the longest chain.  Neighbours are never
    gathered: a node's smallest one is an aggregate, combined before the shuffle.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both).where("a > low")  # larger neighbours of every node
        edges = edges.select("a", F.col("low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = materialize(moved.union(smallest).distinct())
        previous, state = state, _state(edges)
        if state == previous:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hang(both: DataFrame) -> DataFrame:
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), "low")


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
