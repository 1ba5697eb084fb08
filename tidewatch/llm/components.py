"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.store import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges(a, b)``, as ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger, then to its smaller neighbours.  The number
    of rounds grows with the logarithm of the longest chain.  Each round is a
    written table; only a count and a checksum come to the driver.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = before = None
    while True:
        links = materialize(links, "components")
        if before is not None:
            discard(before)
        before = links
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        links = (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(small.select("a", F.col("low").alias("b"))).distinct())
