"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; component is its smallest node.

    ``links`` has the columns ``a`` and ``b``.  Alternates the large-star and
    small-star steps: each replaces links by links to the smallest neighbour, so
    every component shrinks to a star around its smallest node in a number of
    steps that grows with the logarithm of its size.  Each step is two aggregates
    and a join on the node; a node with very many links is split by the join.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(small.unionByName(low.select(F.col("hub").alias("a"), F.col("low").alias("b"))).distinct(), "links")
