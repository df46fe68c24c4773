"""Triggers and idempotent per-batch writes shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"


def trigger_options(trigger: str | None) -> dict:
    """``"available_now"`` drains what is there and stops; text such as
    ``"60 seconds"`` is a processing-time cadence; None runs batches back to back."""
    if trigger is None:
        return {}
    if trigger == AVAILABLE_NOW:
        return {"availableNow": True}
    return {"processingTime": trigger}


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=None,
                max_records_per_file: int | None = None) -> None:
    """Write one micro-batch to its own folder, exactly once.

    A replayed batch (after a failure between the write and the checkpoint
    commit) carries the same rows: when the folder already holds a committed
    write it is left as it is; an uncommitted attempt of this batch is
    replaced.
    """
    folder = batch_path(root, batch_id)
    if _committed(df.sparkSession, folder):
        return
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.parquet(folder)


def write_batch_partitions(df: DataFrame, root: str, batch_id: int, partition_by,
                           max_records_per_file: int | None = None) -> None:
    """Write one micro-batch under ``<col>=<value>/.../batch_id=<id>`` folders.

    The leading partition columns come first (for example the month, so
    readers prune by month before anything else) and the batch id last.  With
    dynamic partition overwrite only this batch's folders are replaced, so a
    replayed batch overwrites its own earlier attempt and nothing else.
    """
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    w = (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic"))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.partitionBy(*partition_by, "batch_id").parquet(root)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders written by :func:`write_batch` under ``root``, as one table.

    ``schema`` lists the stored columns; the ``batch_id`` folder key is dropped.
    An absent root reads as empty.
    """
    from tickbook.session import path_is_dir
    if not path_is_dir(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).schema(schema).parquet(f"{root}/batch_id=*") \
        .select(*[f.name for f in schema.fields])


def run(writer, checkpoint: str, trigger: str | None, wait: bool) -> StreamingQuery:
    q = writer.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()
    if wait:
        q.awaitTermination()
    return q
