"""Ingest monitoring: how late frames land and how often texts repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.ingest import ACCEPTED

LATE_AFTER_MS = 60_000


def delivery_delay(classified: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per feed: accepted trades, and how long after its trade time each landed.

    ``classified`` is the output of :func:`tickbook.operators.ingest.classify`,
    which carries each frame's ``received_at``, so no join is needed.
    Returns ``feed_id, trades, late_trades, mean_delay_ms, max_delay_ms,
    early_trades``: the delay is ``received_at - T``; a trade is late when it
    landed more than ``late_after_ms`` after its time, early when it landed
    before it (clock skew).  All parts are partial aggregates.
    """
    j = classified.where(F.col("outcome") == ACCEPTED)
    delay = F.try_subtract(F.unix_millis("received_at"), F.col("trade_time_ms"))
    return (j.withColumn("delay", delay).groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(F.col("delay") > late_after_ms).cast("bigint").alias("late_trades"),
                 F.avg("delay").alias("mean_delay_ms"),
                 F.max("delay").alias("max_delay_ms"),
                 F.count_if(F.col("delay") < 0).cast("bigint").alias("early_trades")))


def repeated_texts(frames: DataFrame) -> DataFrame:
    """Per feed: frames, distinct non-null texts, and frames repeating an earlier text.

    Redelivered frames cannot be told from genuine equal trades, so this is a
    rate to watch, not a filter.  The per-text counts are partial aggregates,
    so one very frequent text does not gather in one task.
    """
    per_text = frames.groupBy("feed_id", F.sha2("value", 256).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("text").isNotNull()
    return per_text.groupBy("feed_id").agg(
        F.sum("n").cast("bigint").alias("frames"), F.count("text").alias("distinct_texts"),
        F.coalesce(F.sum(F.when(known, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeats"))
