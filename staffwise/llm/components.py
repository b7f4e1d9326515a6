"""Connected components of a graph of links, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of links (``a``, ``b``).

    Each round hangs the neighbours of a node below its smallest neighbour, larger ones first
    and smaller ones next, until only stars are left. Links never leave the executors.
    """
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")).where("node > lower")
    down = stored(down.distinct(), "links")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.least(F.min("lower"), F.first("node")).alias("root"))
        # Larger neighbours of a node go below the smallest of its neighbourhood.
        large = down.select(F.col("lower").alias("node"), F.col("node").alias("far")).join(least, "node")
        large = large.select(F.col("far").alias("node"), F.col("root").alias("lower")).distinct()
        # Of each node, the smaller neighbours go below the smallest of them.
        root = large.groupBy("node").agg(F.min("lower").alias("root"))
        small = large.join(root, "node").select(F.explode(F.array("node", "lower")).alias("node"), F.col("root").alias("lower"))
        down = stored(small.where("node > lower").distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("node", "lower").cast("decimal(20,0)"))).first()
        if now == before:
            return down.select("node", F.col("lower").alias("component")).unionByName(
                down.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
            )
        before = now
