"""Store layouts, lake rewrite, backfill de-duplication, snapshots and table management."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from test_golden import mart, ts
from tickbook.plans import lake_jobs, storage_jobs
from tickbook.session import run_dir
from tickbook.sources import storage


def test_symbol_layout_sorted_microsecond_files(spark, data_dir):
    path = f"{run_dir(spark, 'test-layout')}/mart"
    out = storage_jobs.mart_symbol_layout(spark, f"{data_dir}/sf0.01", path)
    assert out.count() == spark.read.parquet(f"{data_dir}/sf0.01/mart_trades.parquet").count()
    path4 = f"{run_dir(spark, 'test-layout')}/mart4"
    storage.write_symbol_layout(spark.read.parquet(f"{data_dir}/sf0.01/mart_trades.parquet"), path4, files=4)
    ranges = []
    for f in sorted(glob.glob(f"{path4}/*.parquet")):
        t = pq.read_table(f)
        assert str(t.schema.field("trade_time").type) == "timestamp[us, tz=UTC]"
        keys = list(zip(t.column("symbol").to_pylist(), t.column("trade_time").to_pylist()))
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    assert len(ranges) == 4
    ranges.sort()
    # Files cover disjoint, ordered (symbol, time) ranges.
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_month_layout_partitions_and_order(spark, data_dir):
    path = f"{run_dir(spark, 'test-layout')}/exact"
    storage_jobs.mart_month_layout(spark, f"{data_dir}/sf0.01", path)
    dirs = sorted(d.rsplit("=", 1)[1] for d in glob.glob(f"{path}/yyyymm=*"))
    assert "197001" in dirs and "202401" in dirs and "202402" in dirs
    for f in glob.glob(f"{path}/yyyymm=*/*.parquet"):
        t = pq.read_table(f)
        keys = list(zip(t.column("trade_time").to_pylist(), t.column("symbol").to_pylist()))
        assert keys == sorted(keys)


def test_lookback_reads_only_recent_months(spark, data_dir):
    from tickbook.operators.bars import lookback_filter
    path = f"{run_dir(spark, 'test-layout')}/exact"
    storage_jobs.mart_month_layout(spark, f"{data_dir}/sf0.01", path)
    df = lookback_filter(spark.read.parquet(path), "2024-02-05T00:00:00+00:00", 24)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "202402" in plan


def test_rebuild_lake_publishes_complete_snapshot(spark, data_dir):
    root = run_dir(spark, "test-lake")
    first = lake_jobs.rebuild_lake_partitions(spark, f"{data_dir}/sf0.01", root)
    assert storage.current_snapshot(spark, root).startswith(f"{root}/snapshot-")
    n = spark.read.parquet(f"{data_dir}/sf0.01/lake_trades.parquet").count()
    assert first.count() == n
    again = lake_jobs.rebuild_lake_partitions(spark, f"{data_dir}/sf0.01", root)
    assert again.count() == n
    assert first.where(F.col("trade_time").isNull() & (F.col("year") != "unknown_year")).count() == 0


def test_snapshot_pointer_switches_atomically(spark):
    root = run_dir(spark, "test-snap")
    assert storage.read_snapshot(spark, root, "x int").count() == 0
    storage.publish_snapshot(spark.range(3).withColumnRenamed("id", "x"), root, "1")
    storage.publish_snapshot(spark.range(5).withColumnRenamed("id", "x"), root, "2")
    assert storage.read_snapshot(spark, root, "x long").count() == 5
    assert storage.current_snapshot(spark, root).startswith(f"{root}/snapshot-2-")


def test_ensure_keeps_rows_and_reset_needs_request(spark):
    root = run_dir(spark, "test-tables")
    db = "tables_" + root.rsplit("-", 1)[-1]
    storage.ensure_trade_tables(spark, db, root)
    assert spark.table(f"{db}.mart_trades").count() == 0
    mart(spark).write.mode("append").insertInto(f"{db}.mart_trades")
    storage.ensure_trade_tables(spark, db, root)
    assert spark.table(f"{db}.mart_trades").count() == 18
    spark.createDataFrame([("A", "1.0", "1", ts("2024-01-01 00:00:00"), 202401)],
                          spark.table(f"{db}.exact_trades").schema).write.insertInto(f"{db}.exact_trades")
    assert storage.reset_exact_mart(spark, db, root) is None
    assert spark.table(f"{db}.exact_trades").count() == 1
    checkpoint = storage.reset_exact_mart(spark, db, root, confirm=True)
    assert checkpoint and spark.table(f"{db}.exact_trades").count() == 0
    assert spark.table(f"{db}.exact_trades").columns == ["symbol", "price", "quantity", "trade_time", "yyyymm"]
