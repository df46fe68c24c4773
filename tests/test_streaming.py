"""Streaming jobs: late data, restarts and stream-equals-batch."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from oracle import multiset
from test_golden import AS_OF, SMALL, mart, naive, ts
from tickbook.plans import dashboards as dash
from tickbook.schemas import MART_TRADES, MINUTE_DASHBOARD
from tickbook.session import run_dir
from tickbook.streaming import bars as bar_streams
from tickbook.streaming import serving
from tickbook.streaming.common import AVAILABLE_NOW


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_late_trade_revises_serving_table(spark):
    root = run_dir(spark, "test-serve")
    land(mart(spark), f"{root}/in", "batch1")
    stream = spark.readStream.schema(MART_TRADES).parquet(f"{root}/in/*")

    def run_once():
        serving.serve(spark.readStream.schema(MART_TRADES).parquet(f"{root}/in/*"), MART_TRADES,
                      lambda t: dash.minute_dashboard(t, AS_OF, 1), MINUTE_DASHBOARD,
                      f"{root}/store", f"{root}/serving", f"{root}/ck", trigger=AVAILABLE_NOW, wait=True,
                      since=serving.lookback_start(AS_OF, 1))

    assert stream.isStreaming
    run_once()
    first = serving.read_serving(spark, f"{root}/serving", MINUTE_DASHBOARD).orderBy("minute").collect()
    assert [r.minute for r in first] == [naive("2024-01-01 00:00:00"), naive("2024-01-01 00:05:00"),
                                         naive("2024-01-01 00:06:00")]
    # A late ETH trade for minute 1 arrives after newer trades; restart from the checkpoint.
    late = spark.createDataFrame([("ETHUSDT", 15.0, 1.0, ts("2024-01-01 00:01:30"))], MART_TRADES)
    land(late, f"{root}/in", "batch2")
    run_once()
    second = serving.read_serving(spark, f"{root}/serving", MINUTE_DASHBOARD).orderBy("minute").collect()
    assert [r.minute for r in second][:2] == [naive("2024-01-01 00:00:00"), naive("2024-01-01 00:01:00")]
    assert [r.eth_ma for r in second] == [10.0, 12.5, 18.75, 23.0]
    batch = dash.minute_dashboard(mart(spark).unionByName(late), AS_OF, 1).collect()
    assert [tuple(r) for r in second] == [tuple(r) for r in batch]


def test_streaming_bars_equal_batch_bars(spark):
    root = run_dir(spark, "test-bars")
    half = len(SMALL) // 2
    land(mart(spark, SMALL[:half]), f"{root}/in", "a")
    land(mart(spark, SMALL[half:] + SMALL[:2]), f"{root}/in", "b")
    src = spark.readStream.schema(MART_TRADES).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")
    bar_streams.stream_partials(src, bar_streams.minute_partials, f"{root}/p", f"{root}/ck",
                                trigger=AVAILABLE_NOW, wait=True)
    got = {(r.symbol, r.minute): (r.trades, r.price_sum) for r in
           bar_streams.merged_minute_bars(spark, f"{root}/p").collect()}
    allrows = spark.read.parquet(f"{root}/in/*")
    want = {(r.symbol, r.minute): (r.t, r.s) for r in allrows.groupBy(
        "symbol", F.date_trunc("minute", "trade_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("t"), F.sum("price").alias("s")).collect()}
    assert got == want
    assert len(os.listdir(f"{root}/p/day=2024-01-01")) >= 2
    assert all(isinstance(k[1], dt.datetime) for k in got)


def test_text_frames_feed_the_classifier(spark):
    from tickbook.operators import ingest
    from tickbook.sources.landing import text_frames
    from test_golden import FRAMES, frames_and_feed
    root = run_dir(spark, "test-text")
    os.makedirs(f"{root}/landed")
    with open(f"{root}/landed/frames.txt", "w") as fh:
        fh.write("\n".join(v for v, _, _ in FRAMES) + "\n")
    frames = text_frames(spark, f"{root}/landed", 7, streaming=False)
    _, feed = frames_and_feed(spark)
    got = sorted(r.outcome for r in ingest.classify(frames, feed, trim="all").collect())
    assert got == sorted(o for _, o, _ in FRAMES)


def test_store_reads_only_days_in_the_lookback(spark):
    root = run_dir(spark, "test-store")
    serving.append_to_store(mart(spark), f"{root}/store", 0)
    assert sorted(os.listdir(f"{root}/store")) == ["day=2023-12-31", "day=2024-01-01"]
    recent = serving.read_store(spark, f"{root}/store", MART_TRADES, ts("2024-01-01 00:00:00"))
    assert recent.count() == len(SMALL) - 1
    assert serving.read_store(spark, f"{root}/store", MART_TRADES).count() == len(SMALL)
    serving.append_to_store(mart(spark), f"{root}/store", 0)  # a replayed batch
    assert serving.read_store(spark, f"{root}/store", MART_TRADES).count() == len(SMALL)


def test_bounded_writes_keep_every_row(spark, data_dir):
    from tickbook.plans import ingest_jobs, stream_jobs
    tables = f"{data_dir}/sf0.01"
    got = {r.sink: r for r in stream_jobs.bounded_mart_batches(spark, tables).collect()}
    assert got["direct"].largest_file_rows <= 100 and got["topic"].largest_file_rows <= 1000
    assert got["direct"].rows == stream_jobs.ingest_frames_to_exact_mart(spark, tables).count()
    decoded = ingest_jobs.decode_trade_messages(spark, tables)
    loadable = decoded.where("symbol is not null and price is not null and quantity is not null "
                             "and trade_time is not null").count()
    assert got["topic"].rows == loadable


@pytest.mark.parametrize("as_of", ["2024-01-01T01:00:00+00:00", "2024-01-01T01:00:04.5+00:00",
                                   "2024-01-01T01:01:01+00:00"])
def test_bar_serving_equals_batch_with_split_buckets(spark, as_of):
    from test_golden import exact
    from tickbook.schemas import EXACT_TRADES, TEN_SECOND_DASHBOARD
    from tickbook.streaming import bars as bar_streams
    root = run_dir(spark, "test-bar-serving")
    late = [("ETHUSDT", 15.0, 1.0, "2024-01-01 00:01:30.000"), ("BTCUSDT", 101.0, 1.0, "2024-01-01 00:00:04.000")]
    land(mart(spark), f"{root}/in", "a")
    land(mart(spark, late), f"{root}/in", "b")
    land(exact(spark), f"{root}/ex", "a")
    land(exact(spark, late), f"{root}/ex", "b")

    m_boundary = serving.between(spark.read.schema(MART_TRADES).parquet(f"{root}/in/*"))
    t_boundary = serving.between(spark.read.schema(EXACT_TRADES).parquet(f"{root}/ex/*"))

    def minute_view(partials_root):
        bars = serving.minute_bars_from_partials(spark, partials_root, m_boundary, as_of, 1)
        return dash.minute_dashboard_from_bars(bars, 1, missing="zero")

    def ten_view(partials_root):
        bars = serving.ten_second_bars_from_partials(spark, partials_root, t_boundary, as_of, 1)
        counts = serving.recent_counts_from_partials(spark, partials_root, t_boundary, as_of, 1)
        return dash.ten_second_dashboard_from_bars(bars, counts, 1, frame_rows=2)

    for sub, schema, partials, col, view in (
            ("m", MART_TRADES, bar_streams.minute_partials, "minute", minute_view),
            ("t", EXACT_TRADES, bar_streams.ten_second_partials, "bucket", ten_view)):
        src_dir = "in" if sub == "m" else "ex"
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/{src_dir}/*")
        serving.serve_bars(src, partials, col, view, f"{root}/{sub}", f"{root}/{sub}-ck",
                           trigger=AVAILABLE_NOW, wait=True)
    got_m = serving.read_serving(spark, f"{root}/m/serving", MINUTE_DASHBOARD).collect()
    want_m = dash.minute_dashboard(mart(spark, SMALL + late), as_of, 1, missing="zero").collect()
    assert multiset(got_m) == multiset(want_m) and len(want_m) > 0
    got_t = serving.read_serving(spark, f"{root}/t/serving", TEN_SECOND_DASHBOARD).collect()
    want_t = dash.ten_second_dashboard(exact(spark, SMALL + late), as_of, 1, frame_rows=2).collect()
    assert multiset(got_t) == multiset(want_t) and len(want_t) > 0


def test_compaction_keeps_merged_bars_and_later_batches(spark):
    from tickbook.streaming import bars as bar_streams
    from tickbook.streaming.compaction import compact_day, sum_by
    root = run_dir(spark, "test-compact")
    parts = f"{root}/partials"
    for i, chunk in enumerate([SMALL[:6], SMALL[6:12], SMALL[12:]]):
        serving.append_partials(bar_streams.minute_partials(mart(spark, chunk)), parts, i, "minute")

    def merged():
        p = serving.read_store(spark, parts, bar_streams.MINUTE_PARTIALS)
        return {(r.symbol, r.minute): (r.t, r.s) for r in
                p.groupBy("symbol", "minute").agg(F.sum("trades").alias("t"), F.sum("price_sum").alias("s")).collect()}

    before = merged()
    cols = [f.name for f in bar_streams.MINUTE_PARTIALS.fields]
    merge = sum_by(["symbol", "minute"], ["trades", "price_sum"])
    assert compact_day(spark, parts, "2024-01-01", cols, merge)
    assert merged() == before
    late = [("ETHUSDT", 15.0, 1.0, "2024-01-01 00:01:30.000")]
    serving.append_partials(bar_streams.minute_partials(mart(spark, late)), parts, 3, "minute")
    with_late = merged()
    assert with_late[("ETHUSDT", naive("2024-01-01 00:01:00"))] == (1, 15.0)
    assert compact_day(spark, parts, "2024-01-01", cols, merge)
    assert merged() == with_late
    rows = serving.read_store(spark, parts, bar_streams.MINUTE_PARTIALS, ts("2024-01-01 00:00:00")).count()
    assert rows == len([k for k in with_late if k[1] >= naive("2024-01-01 00:00:00")])


def test_refresh_on_demand_republishes(spark):
    from tickbook.streaming import bars as bar_streams
    root = run_dir(spark, "test-refresh")
    land(mart(spark), f"{root}/in", "a")
    src = spark.readStream.schema(MART_TRADES).parquet(f"{root}/in/*")
    boundary = serving.between(spark.read.schema(MART_TRADES).parquet(f"{root}/in/*"))

    def view(partials_root):
        return dash.minute_dashboard_from_bars(
            serving.minute_bars_from_partials(spark, partials_root, boundary, AS_OF, 1), 1)

    serving.serve_bars(src, bar_streams.minute_partials, "minute", view, root, f"{root}/ck",
                       trigger=AVAILABLE_NOW, wait=True)
    first = serving.read_serving(spark, f"{root}/serving", MINUTE_DASHBOARD).collect()
    target = serving.refresh_bars(view, root)
    assert "ondemand" in target
    assert serving.read_serving(spark, f"{root}/serving", MINUTE_DASHBOARD).collect() == first
