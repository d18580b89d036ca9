"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.storage import materialize


def _hang_low(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, and then every node, onto the smallest neighbour."""
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    large = materialize(large.distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (
        small.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(small.select("high", "least"))
        .where("high != low")
        .distinct()
    )


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge.

    ``edges`` holds one pair of integers per row. Edges are rehung, in turns that
    grow only with the logarithm of the graph's size, until every component is a
    star around its smallest node. Only two numbers per turn reach the driver.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    edges = materialize(edges.where("high != low").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state, edges = now, materialize(_hang_low(edges))
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))
