"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour to the least node around: larger neighbours, or else smaller ones and the node."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    around = edges.select(high.alias("a"), low.alias("b"))
    if large:
        around = around.union(around.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Columns node and component (the least node reachable) of every node that has an edge (a, b).

    Alternating star operations shorten all paths until each node hangs on the
    least of its component; the number of steps grows with the logarithm of the
    component's size. ``written`` stores each step as a table and reads it back, so
    that a lost executor repeats no more than that step.
    """
    edges = written(edges.where("a != b").distinct())
    before = None
    while True:
        edges = written(_star(edges, large=True))
        edges = written(_star(edges, large=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = state
