"""Connected components of a link table, without bringing links to the driver.

Alternates two steps until no link changes: every node's larger neighbours are
linked to its smallest neighbour, then every node and its smaller neighbours are.
Each step is a partial aggregation and a join, so a node with very many
links is no burden on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link."""
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")) \
        .where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
