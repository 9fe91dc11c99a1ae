"""Connected components of a graph of links, as DataFrame joins.

Alternating star steps: every node points its larger neighbours, then its
smaller ones, at the smallest node it knows.  The number of steps grows with
the logarithm of the graph's size.  A node with very many links is only ever
aggregated with map-side combining or joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import stored


def _minima(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (a, b); the root is the smallest node.

    Links may come in either direction, repeated or from a node to itself;
    nodes without a link to another are left out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_minima(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct()
        small = large.join(_minima(large), "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(small.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
