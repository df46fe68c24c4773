"""Comparing what two trade stores hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.timecols import floor_to_minute


def per_minute_counts(lake: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows per symbol and UTC minute in the lake (rows with a time) and the mart.

    Both sides are tagged and unioned, then grouped once: one shuffle with a
    partial aggregate, no join, and a NULL lake symbol forms its own group.
    """
    def tag(df, lake_flag):
        return df.select("symbol", floor_to_minute("trade_time").alias("minute"),
                         F.lit(lake_flag).alias("_lake"))

    both = tag(lake.where(F.col("trade_time").isNotNull()), 1).unionByName(tag(mart, 0))
    return (both.groupBy("symbol", "minute")
            .agg(F.sum("_lake").cast("bigint").alias("lake_rows"),
                 F.sum(1 - F.col("_lake")).cast("bigint").alias("mart_rows"))
            .withColumn("difference", F.col("lake_rows") - F.col("mart_rows")))
