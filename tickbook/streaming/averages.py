"""Moving averages per symbol, kept up to date while trades stream in.

A late trade changes its own minute's bar and the averages of the next bars, as many as a frame
holds.  Each batch adds partial bars and then only the averages that it changed,
both by day; of several averages for one minute the latest counts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickbook.operators.rolling import changed_means
from tickbook.streaming.bars import MINUTE_PARTIALS, minute_partials
from tickbook.streaming.common import run
from tickbook.streaming.serving import append_partials, read_store

_VERSION = T.StructField("version", T.LongType())
_PARTIALS = T.StructType([*MINUTE_PARTIALS.fields, _VERSION])
AVERAGES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("minute", T.TimestampType()),
    T.StructField("price", T.DoubleType()), T.StructField("ma", T.DoubleType()), _VERSION,
])


def _since(spark: SparkSession, root: str, schema: T.StructType, start: datetime) -> DataFrame:
    return read_store(spark, root, schema, start).where(F.col("minute") >= F.lit(start))


def keep_averages(trades: DataFrame, root: str, checkpoint: str, since: Callable[[], datetime], frame_rows: int = 60,
                  trigger: str | None = None, wait: bool = False) -> StreamingQuery:
    """Average each symbol's last ``frame_rows`` minute bars, recomputing only what a batch changes.

    Bars before ``since()``, a full minute, are not read, so a batch costs the same however long the
    stream has run.  On a live stream let it lie a frame and the longest expected delay back.
    """
    spark = trades.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        start = since()
        append_partials(minute_partials(batch).withColumn("version", F.lit(batch_id).cast("bigint")),
                        f"{root}/partials", batch_id, "minute")
        bars = _since(spark, f"{root}/partials", _PARTIALS, start).groupBy("symbol", "minute").agg(
            (F.sum("price_sum") / F.sum("trades")).alias("price"), F.max("version").alias("version"))
        revised = changed_means(bars.withColumn("changed", F.col("version") == batch_id), ["symbol"], "minute", ["price"],
                                frame_rows, "changed", ["ma"])
        append_partials(revised.select("symbol", "minute", "price", "ma", F.lit(batch_id).cast("bigint").alias("version")),
                        f"{root}/averages", batch_id, "minute")

    return run(trades.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def current_averages(spark: SparkSession, root: str, since: datetime) -> DataFrame:
    """The averages kept under ``root`` from the minute ``since`` on: ``symbol, minute, price, ma``."""
    latest = _since(spark, f"{root}/averages", AVERAGES, since).groupBy("symbol", "minute").agg(
        F.max_by(F.struct("price", "ma"), "version").alias("latest"))
    return latest.select("symbol", "minute", "latest.price", "latest.ma")
