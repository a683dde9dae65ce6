"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node that occurs in a link; component is its smallest node.

    Links are undirected; repeats and self-links change nothing.  Each round
    hangs every node's larger neighbours below its smallest one and then its
    smaller neighbours likewise, which keeps all connections and shortens
    chains by half or more.  Rounds end when every component is a star around
    its smallest node.  Each round's links are written to the shared folder,
    so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges = materialize(edges, spark, "component-links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        hung = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        below = hung.join(lowest, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        after = materialize(below.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), spark, "component-links")
        tops = after.select("v").distinct().join(after.select(F.col("u").alias("v")), "v", "left_semi")
        twice = after.groupBy("u").count().filter("count > 1")
        edges = after
        if tops.isEmpty() and twice.isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
