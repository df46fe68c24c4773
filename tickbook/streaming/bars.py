"""Tumbling event-time bars kept current as trades stream in.

Each micro-batch is reduced to partial bars (count and sums per symbol and
bucket) and appended; the current bars are the merge of all partials.  A
late trade therefore revises its own bar at the next merge, nothing is
dropped for lateness, and no unbounded streaming state is kept: the store
holds mergeable partials, which a periodic compaction can fold together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.numbers import decimal_text_to_double
from tickbook.functions.timecols import floor_to_seconds
from tickbook.streaming.common import run

MINUTE_PARTIALS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("minute", T.TimestampType()),
    T.StructField("trades", T.LongType()), T.StructField("price_sum", T.DoubleType()),
])

TEN_SECOND_PARTIALS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bucket", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("priced", T.LongType()),
    T.StructField("price_sum", T.DoubleType()),
])


def minute_partials(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol", floor_to_seconds("trade_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("price").alias("price_sum"))


def ten_second_partials(exact: DataFrame) -> DataFrame:
    px = decimal_text_to_double(F.col("price"))
    return exact.groupBy("symbol", floor_to_seconds("trade_time", 10).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(px).alias("priced"), F.sum(px).alias("price_sum"))


def stream_partials(trades: DataFrame, reduce, root: str, checkpoint: str,
                    trigger: str | None = None, wait: bool = False, bucket_col: str | None = None) -> StreamingQuery:
    """Append each batch's partial bars (``reduce(batch)``) under ``root``,
    in ``day=D/batch_id=N`` folders by the day of ``bucket_col`` (the first
    timestamp column of the partials when not given)."""
    from tickbook.streaming.serving import append_partials

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = reduce(batch)
        col = bucket_col or next(f.name for f in parts.schema.fields if f.dataType.typeName() == "timestamp")
        append_partials(parts, root, batch_id, col)
    return run(trades.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def read_store(spark: SparkSession, root: str, schema) -> DataFrame:
    from tickbook.streaming.serving import read_store as read_day_store
    return read_day_store(spark, root, schema)


def merged_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current one-minute bars: ``symbol, minute, trades, price_sum, price_avg``."""
    p = read_store(spark, root, MINUTE_PARTIALS)
    return (p.groupBy("symbol", "minute")
            .agg(F.sum("trades").cast("bigint").alias("trades"), F.sum("price_sum").alias("price_sum"))
            .withColumn("price_avg", F.col("price_sum") / F.col("trades")))


def merged_ten_second_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current ten-second bars: ``symbol, bucket, rows, priced, price_sum, price_avg``."""
    p = read_store(spark, root, TEN_SECOND_PARTIALS)
    m = p.groupBy("symbol", "bucket").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("priced").cast("bigint").alias("priced"),
        F.sum("price_sum").alias("price_sum"))
    return (m.withColumn("price_sum", F.when(F.col("priced") > 0, F.col("price_sum")))
            .withColumn("price_avg", F.col("price_sum") / F.col("priced")))
