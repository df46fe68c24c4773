"""Landed exchange frames and the trade topic as Spark sources and sinks.

Frames from live connections are landed as text files (one frame per line)
or as Parquet with the ``raw_frames`` schema; either can be read as a batch
or as a stream.  Trade messages go to Kafka in production; offline they are
written as Parquet files with the same ``value`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def text_frames(spark: SparkSession, path: str, feed_id: int, streaming: bool = True) -> DataFrame:
    """Frames landed as text lines under ``path`` by one feed's connection.

    Returns the ``raw_frames`` columns, with the file's modification time as
    ``received_at``.  ``frame_id`` is a 64-bit hash of the file path and the
    line's position in it, so it is the same whenever a file is read again,
    in batch or as a stream.  Each file is read whole and split into lines,
    which suits the small per-flush files a landing connection writes.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.format("text").option("wholetext", "true").load(path)
    meta = F.col("_metadata")
    pieces = F.split(F.col("value"), "\n")
    lines = files.select(meta.file_path.alias("_file"), meta.file_modification_time.alias("received_at"),
                         F.size(pieces).alias("_pieces"), F.posexplode(pieces).alias("_line", "value"))
    # A file that ends with a newline yields an empty last piece; it is not a frame.
    lines = lines.where(~((F.col("_line") == F.col("_pieces") - 1) & (F.col("value") == "")))
    return lines.select(F.xxhash64("_file", "_line").alias("frame_id"),
                        F.lit(feed_id).cast("bigint").alias("feed_id"), "received_at", "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``value`` texts as unkeyed Kafka messages.

    The Kafka sink is at-least-once: after a failure a batch may be sent
    again, which consumers see as a repeated message.
    """
    w = (messages.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
         .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
