"""Moving averages kept by a stream equal those of a full computation; all trades are made up for the test."""

import datetime as dt
import random

import pytest

from test_golden import ts
from tickbook.plans import dashboards, jobs, stream_jobs
from tickbook.schemas import MART_TRADES
from tickbook.session import run_dir
from tickbook.streaming import averages
from tickbook.streaming.common import AVAILABLE_NOW


def as_map(df):
    return {(r.symbol, r.minute): (pytest.approx(r.price, nan_ok=True), pytest.approx(r.ma, nan_ok=True)) for r in df.collect()}


def plain(df):
    return {(r.symbol, r.minute): (r.price, r.ma) for r in df.collect()}


def test_late_trade_revises_one_frame(spark):
    root, rnd = run_dir(spark, "test-averages"), random.Random(3)
    start = ts("2024-01-01 00:00:00")
    minute = lambda n: start + dt.timedelta(minutes=n, seconds=5)
    first = [(s, rnd.uniform(1, 9), 1.0, minute(n)) for s in ("BTCUSDT", "ETHUSDT") for n in range(0, 6000, 7)]
    late = [("BTCUSDT", 50.0, 1.0, minute(2100))]
    unseen = [("BTCUSDT", 20.0, 1.0, minute(2101)), ("XRPUSDT", float("nan"), 1.0, minute(9))]

    def stored():
        return spark.read.option("basePath", f"{root}/averages").parquet(f"{root}/averages")

    for n, rows in enumerate((first, late, unseen)):
        spark.createDataFrame(rows, MART_TRADES).coalesce(1).write.parquet(f"{root}/in/{n}")
        source = spark.readStream.schema(MART_TRADES).parquet(f"{root}/in/*")
        averages.keep_averages(source, root, f"{root}/checkpoint", lambda: start, trigger=AVAILABLE_NOW, wait=True)
        trades = spark.read.schema(MART_TRADES).parquet(f"{root}/in/*")
        want = dashboards.symbol_moving_averages(trades, "2024-01-02 00:00:00", 24)
        assert plain(averages.current_averages(spark, root, start)) == as_map(want)
    assert stored().where("version = 1").count() == 60
    assert stored().where("version = 2").count() == 61


def test_kept_averages_of_stored_trades(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = plain(stream_jobs.streaming_moving_avg(spark, folder))
    assert len(got) > 100
    assert got == as_map(jobs.moving_avg_per_symbol(spark, folder))
