"""Connected components of a graph of links, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``).

    ``component`` is the smallest node that can be reached. Links may repeat, point
    either way or join a node to itself. Each round sends every node's smallest
    neighbour to its larger and then to its smaller neighbours, which turns any graph
    into stars within a number of rounds that grows with the logarithm of its size.
    A node's neighbours meet only in aggregates with partial results and in joins
    that adaptive execution can split, so one large component is no hot spot.
    """
    both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = keep(both, "links")
    edges = links.where("a <> b")
    settled = None
    while True:
        # Every larger neighbour, and the node itself, points to the smallest one.
        either = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = either.groupBy("node").agg(F.min("near").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = either.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
        edges = keep(large.distinct(), "links")
        # Every smaller neighbour points to the smallest one as well.
        lows = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lows, "a")
        small = joined.select("a", F.col("low").alias("b")).union(
            joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        edges = keep(small.distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == settled:
            break
        settled = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
    return stars.union(alone).groupBy("node").agg(F.min("component").alias("component"))
