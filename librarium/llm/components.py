"""Connected components of a table of links, without moving the links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.llm.storage import stored


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Ties the larger (``upward``) or the smaller neighbours of every node to the least node among them."""
    near = edges.union(edges.select("b", "a")) if upward else edges
    least = stored(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    tied = near.join(least, "a")
    tied = tied.filter("b > a") if upward else tied.union(least.select("a", F.col("a").alias("b"), "least"))
    return stored(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for both ends of every link ``(a, b)``; the component is its least node.

    Alternates two steps that keep the components and halve distances until
    every node hangs on its component's least node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        edges = _hook(_hook(edges, True), False)
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        state = found
