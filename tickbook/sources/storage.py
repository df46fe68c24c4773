"""Trade stores: the two mart layouts, table creation and reset, and
snapshots published so that readers never see a half-written one.

Layouts
    symbol layout (double-price mart): files range-partitioned on
    ``(symbol, trade_time)`` and sorted within, so each file covers a narrow
    symbol range and Parquet min/max statistics skip most files for a
    per-symbol time range.  A hot symbol spans several files (split by time),
    so one symbol never lands in one task.

    month layout (exact mart): ``yyyymm`` directories, rows sorted by
    ``trade_time`` then ``symbol`` inside each, so lookback filters prune
    whole months and row groups.

Timestamps are written as INT64 microseconds, not the legacy 96-bit form.
Writers refuse to replace an existing folder unless the caller passes
``mode="overwrite"``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.timecols import yyyymm_of
from tickbook.schemas import EXACT_TRADES, MART_TRADES
from tickbook.sources.loads import ensure_table


def _micros(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def by_range(rows: DataFrame, *cols: str, files: int | None = None) -> DataFrame:
    """Rows split by ranges of ``cols`` and sorted by them.

    Without ``files`` adaptive execution sizes the parts from the data that is
    there (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")  # streaming batches come with it off
    parts = rows.repartitionByRange(files, *cols) if files else rows.repartitionByRange(*cols)
    return parts.sortWithinPartitions(*cols)


def symbol_layout(trades: DataFrame, files: int | None = None) -> DataFrame:
    """Rows arranged for the symbol layout: range partitions, sorted within."""
    return by_range(trades, "symbol", "trade_time", files=files)


def month_layout(trades: DataFrame, files: int | None = None) -> DataFrame:
    """Rows arranged for the month layout, with ``yyyymm`` derived from the time."""
    return by_range(trades.withColumn("yyyymm", yyyymm_of(F.col("trade_time"))), "yyyymm", "trade_time", "symbol",
                    files=files)


def write_symbol_layout(trades: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    _micros(trades.sparkSession)
    symbol_layout(trades, files).write.mode(mode).parquet(path)


def write_month_layout(trades: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    _micros(trades.sparkSession)
    month_layout(trades, files).write.mode(mode).partitionBy("yyyymm").parquet(path)


# --- tables ---------------------------------------------------------------------

def ensure_trade_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and both marts when absent; never touch existing ones.

    Tables are external Parquet tables under ``location``, with exactly their fixed columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    ensure_table(spark, f"`{database}`.`mart_trades`", MART_TRADES, f"{location}/mart_trades")
    ensure_table(spark, f"`{database}`.`exact_trades`", EXACT_TRADES, f"{location}/exact_trades", ("yyyymm",))


def reset_exact_mart(spark: SparkSession, database: str, location: str, confirm: bool = False) -> str | None:
    """Drop the exact mart and recreate it empty, only when ``confirm`` is true.

    The table is recreated at a fresh location, so files of the old mart are
    never listed again, and a fresh checkpoint folder name is returned for the
    ingest stream to start from.  Without ``confirm`` nothing changes and None
    is returned.
    """
    if not confirm:
        return None
    fresh = uuid.uuid4().hex[:12]
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`exact_trades`")
    ensure_table(spark, f"`{database}`.`exact_trades`", EXACT_TRADES, f"{location}/exact_trades-{fresh}", ("yyyymm",))
    return f"{location}/checkpoints/exact_ingest-{fresh}"


# --- atomic snapshots -----------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish_snapshot(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new snapshot under ``root`` and make it current.

    The snapshot is written completely to its own folder first; only then is
    a new pointer published (see :func:`publish_pointer`).  Readers follow the
    newest pointer, so they see either the old or the new snapshot, never a
    partial one.  Each attempt has a folder of its own, so a job that stopped
    before it recorded its progress can publish the same version again.
    """
    spark = df.sparkSession
    _micros(spark)
    target = f"{root}/snapshot-{version}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    publish_pointer(spark, root, target)
    return target


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def publish_pointer(spark: SparkSession, root: str, target: str) -> None:
    """Publish a pointer to ``target`` under ``<root>/_pointers``.

    Pointer files are named by publication time, so the newest name wins; each
    is written under a hidden temporary name and renamed into place, which is
    atomic, and no pointer is ever overwritten or deleted.
    """
    fs, _ = _fs(spark, root)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    tmp = _path(spark, f"{root}/_pointers/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(target.encode("utf-8")))
    out.close()
    fs.rename(tmp, _path(spark, f"{root}/_pointers/{name}"))


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the current snapshot under ``root``, or None before the first."""
    fs, _ = _fs(spark, root)
    folder = _path(spark, f"{root}/_pointers")
    if not fs.exists(folder):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                   if not st.getPath().getName().startswith("."))
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(_path(spark, f"{root}/_pointers/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def read_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current snapshot, or an empty DataFrame with ``schema`` before the first."""
    path = current_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
