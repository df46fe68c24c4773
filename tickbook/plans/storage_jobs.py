"""Jobs that store the marts in their query layouts and report on tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbook.schemas import EXACT_TRADES, MART_TRADES
from tickbook.session import run_dir
from tickbook.sources.storage import write_month_layout, write_symbol_layout
from tickbook.sources.tables import read_table


def mart_symbol_layout(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the double-price mart clustered by symbol, then time; read it back."""
    path = path or f"{run_dir(spark, 'mart')}/mart_trades"
    write_symbol_layout(read_table(spark, tables_dir, "mart_trades"), path)
    return spark.read.schema(MART_TRADES).parquet(path)


def mart_month_layout(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the exact mart in monthly partitions, clustered by time then symbol; read it back."""
    path = path or f"{run_dir(spark, 'exact')}/exact_trades"
    exact = read_table(spark, tables_dir, "exact_trades").drop("yyyymm")
    write_month_layout(exact, path)
    return spark.read.schema(EXACT_TRADES).parquet(path).select(*[f.name for f in EXACT_TRADES.fields])
