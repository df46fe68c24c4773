"""Jobs over the lake archive and comparisons between stores."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.timecols import as_of_instant
from tickbook.operators import lake as lake_ops
from tickbook.operators.reconcile import per_minute_counts
from tickbook.plans.jobs import REPLAY_AS_OF
from tickbook.session import run_dir
from tickbook.sources.lake import merge_months, rebuild_lake
from tickbook.sources.storage import write_symbol_layout
from tickbook.sources.tables import read_table


def _lake(spark, d):
    return read_table(spark, d, "lake_trades")


def lake_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_ops.with_partition_keys(_lake(spark, tables_dir))


def lake_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_ops.misfiled_rows(_lake(spark, tables_dir))


def rebuild_lake_partitions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the lake under its own months into a new, then published, snapshot."""
    root = root or run_dir(spark, "lake")
    return rebuild_lake(_lake(spark, tables_dir), root, uuid.uuid4().hex[:12])


def reconcile_lake_and_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_minute_counts(_lake(spark, tables_dir), read_table(spark, tables_dir, "mart_trades"))


def lake_repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_ops.repeated_uploads(_lake(spark, tables_dir))


def compact_months(spark: SparkSession, table: str, as_of=None, file: Column | None = None) -> DataFrame:
    """Merge the archive's small files in every month before that of ``as_of`` (default: now)."""
    now = as_of_instant(as_of) or datetime.now(timezone.utc)
    closed = F.coalesce(F.concat("year", "month").try_cast("int") < now.year * 100 + now.month, F.lit(False))
    return merge_months(spark, table, closed, file)


def lake_to_mart_backfill(spark: SparkSession, tables_dir: str, mart_path: str | None = None) -> DataFrame:
    """Rebuild the double-price mart from the lake after a mart loss.

    Second uploads of a flush are dropped by content fingerprint; rows that
    the mart loader would skip (no symbol, time, price or quantity) are left
    out; the result is written in the symbol layout and read back.
    """
    lake = lake_ops.first_uploads(_lake(spark, tables_dir))
    rows = lake.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull()
                      & F.col("price").isNotNull() & F.col("quantity").isNotNull()) \
        .select(*lake_ops.TRADE_COLS)
    mart_path = mart_path or f"{run_dir(spark, 'mart')}/mart_trades"
    write_symbol_layout(rows, mart_path)
    return spark.read.parquet(mart_path)
