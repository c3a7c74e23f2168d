"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methyloom.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has the long columns a and b.  Every round hangs each node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until
    each component is a star around its smallest node.  This takes a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "links")
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = written(hung, "links")
        least = written(hung.groupBy("a").agg(F.min("b").alias("least")), "links")
        edges = written(
            hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
