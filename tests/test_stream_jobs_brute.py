"""Registered streaming jobs over whole tables agree with row-at-a-time rules."""

import datetime
import math
from collections import Counter

import pytest

import brute
from tickbook.plans import stream_jobs

UTC = datetime.timezone.utc


def _ms(ts):
    return None if ts is None else int(ts.replace(tzinfo=UTC).timestamp() * 1000)


def _n(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def _month_keys(ms):
    if ms is None:
        return "unknown_year", "unknown_month"
    d = datetime.datetime.fromtimestamp(ms / 1000, UTC)
    return f"{d.year:04d}", f"{d.month:02d}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def messages(spark, tables):
    return [r.value for r in spark.read.parquet(f"{tables}/trade_messages.parquet").collect()]


@pytest.fixture(scope="module")
def frames(spark, tables):
    return spark.read.parquet(f"{tables}/raw_frames.parquet").collect()


@pytest.fixture(scope="module")
def feeds(spark, tables):
    return {r.feed_id: (r.symbols, r.variant) for r in
            spark.read.parquet(f"{tables}/feed_subscriptions.parquet").collect()}


def test_archive_holds_every_decodable_message(spark, tables, messages):
    got = Counter((r.symbol, _n(r.price), _n(r.quantity), _ms(r.trade_time), r.year, r.month)
                  for r in stream_jobs.archive_topic_to_lake(spark, tables).collect())
    want = Counter()
    for v in messages:
        ok, sym, p, q, t = brute.decode_message(v)
        if ok:
            want[(sym, _n(p), _n(q), t, *_month_keys(t))] += 1
    assert got == want


def test_mart_loader_and_fan_out(spark, tables, messages):
    mart = Counter()
    lake = Counter()
    for v in messages:
        ok, sym, p, q, t = brute.decode_message(v)
        if ok:
            lake[sym] += 1
        if ok and None not in (sym, p, q, t):
            mart[(sym, _n(p), _n(q), t)] += 1
    got = Counter((r.symbol, _n(r.price), _n(r.quantity), _ms(r.trade_time))
                  for r in stream_jobs.load_topic_to_mart(spark, tables).collect())
    assert got == mart
    fan = {(r.sink, r.symbol): r.trades for r in stream_jobs.fan_out_topic(spark, tables).collect()}
    by_symbol = Counter()
    for (sym, *_), n in mart.items():
        by_symbol[sym] += n
    assert fan == {**{("lake", s): n for s, n in lake.items()}, **{("mart", s): n for s, n in by_symbol.items()}}


def test_frame_ingest_to_topic_and_quarantine(spark, tables, frames, feeds):
    want_acc, want_rej = {}, {}
    for f in frames:
        symbols, variant = feeds[f.feed_id]
        outcome, reason, vals = brute.classify(f.value, brute.subscription(symbols, variant, True))
        if variant == "topic" and outcome == "accepted":
            want_acc[f.frame_id] = vals
        if outcome == "rejected":
            want_rej[f.frame_id] = (f.value, reason)
    got_acc = {r.frame_id: (r.symbol, r.price, r.quantity, r.trade_time)
               for r in stream_jobs.ingest_frames_to_topic(spark, tables).collect()}
    assert got_acc == want_acc
    got_rej = {r.frame_id: (r.value, r.reason) for r in stream_jobs.quarantine_rejected_frames(spark, tables).collect()}
    assert got_rej == want_rej


def test_frame_ingest_to_exact_mart(spark, tables, frames, feeds):
    want = {}
    for f in frames:
        symbols, variant = feeds[f.feed_id]
        if variant != "direct":
            continue
        outcome, _, vals = brute.classify(f.value, brute.subscription(symbols, variant, False), exact=True)
        if outcome == "accepted":
            s, p, q, t = vals
            d = datetime.datetime.fromtimestamp(t / 1000, UTC)
            want[f.frame_id] = (s, p, q, t, d.year * 100 + d.month)
    got = {r.frame_id: (r.symbol, r.price, r.quantity, _ms(r.trade_time), r.yyyymm)
           for r in stream_jobs.ingest_frames_to_exact_mart(spark, tables).collect()}
    assert got == want and len(got) > 0


def test_streaming_counters_equal_batch_counters(spark, tables):
    from tickbook.plans import ingest_jobs
    stream = {tuple(r) for r in stream_jobs.ingest_counters(spark, tables).collect()}
    batch = {tuple(r) for r in ingest_jobs.ingest_counters(spark, tables).collect()}
    assert stream == batch and len(batch) > 0


def test_backfill_drops_only_repeated_uploads(spark, tables):
    from tickbook.plans import lake_jobs
    files = {}
    for r in spark.read.parquet(f"{tables}/lake_trades.parquet").collect():
        files.setdefault(r.object_name, Counter())[(r.symbol, _n(r.price), _n(r.quantity), _ms(r.trade_time))] += 1
    kept = {}
    for name in sorted(files):
        key = frozenset(files[name].items())
        kept.setdefault(key, name)
    want = Counter()
    for name in kept.values():
        for row, n in files[name].items():
            if None not in row:
                want[row] += n
    got = Counter((r.symbol, _n(r.price), _n(r.quantity), _ms(r.trade_time))
                  for r in lake_jobs.lake_to_mart_backfill(spark, tables).collect())
    assert got == want and sum(want.values()) > 0
