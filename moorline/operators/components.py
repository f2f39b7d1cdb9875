"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """The smallest node that each node of ``edges`` can reach: ``node``, ``root``.

    Every round points each node's larger neighbours, then each node and its
    smaller neighbours, at the smallest among them, until nothing changes.
    Each round's links are checkpointed, so that a lost executor costs one.
    """
    edges = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))

    def measure(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = edges.distinct().checkpoint()
    before = measure(edges)
    for _ in range(most_rounds):
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = measure(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
    if before[0]:
        raise RuntimeError(f"groups still change after {most_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
