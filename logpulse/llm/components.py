"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and self-links don't matter.
    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest neighbour, until
    every component is a star around its smallest node.  The rounds grow with the logarithm of the
    longest path, and no step gathers a node's neighbours.
    """
    a, b = links.columns
    star = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    star, before = stored(star), None
    while True:
        size = star.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if size == before:
            return star.select("node", F.col("low").alias("component"))
        before = size
        both = star.union(star.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("to"))
        large = both.join(lowest, "node").where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("to").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(lowest, "node").where(F.col("low") != F.col("to")).select(F.col("low").alias("node"), F.col("to").alias("low"))
        star = stored(small.union(lowest.select("node", "to")).distinct())
