"""Connected components of a large, sparse graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    `links` has the columns a and b of any type with an order. The result has
    node and root; a root's own row is included. Each step links the larger
    neighbours of a node to its smallest one, then the smaller ones, until only
    stars around the roots remain: a logarithmic number of steps. Neighbours
    are never gathered; only their minimum is. Joins sort both sides: broadcasts in every step would fill the memory of Spark's driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(larger.join(least.hint("merge"), "a")
                       .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
