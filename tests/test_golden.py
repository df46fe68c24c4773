"""Small hand-built inputs with known answers: boundaries, gaps, duplicates."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickbook.functions.timecols import display_zone
from tickbook.operators import ingest
from tickbook.operators.counts import recent_counts
from tickbook.operators.snapshots import series_summary
from tickbook.plans import dashboards as dash
from tickbook.schemas import EXACT_TRADES, FEED_SUBSCRIPTIONS, MART_TRADES, RAW_FRAMES

UTC = dt.timezone.utc
AS_OF = "2024-01-01T01:00:00+00:00"

# Trades made up for the test, at the lookback edge (1 ms early, exactly on the cutoff), with gaps:
# ETH misses minute 1, BTC misses minute 2, minute 3 holds only a foreign
# symbol, and 00:05:00 holds two identical BTC trades.
SMALL = [
    ("BTCUSDT", 999, 1, "2023-12-31 23:59:59.999"),
    ("BTCUSDT", 100, 1, "2024-01-01 00:00:00.000"),
    ("BTCUSDT", 102, 9, "2024-01-01 00:00:09.999"),
    ("ETHUSDT", 10, 1, "2024-01-01 00:00:05.000"),
    ("XRPUSDT", 1, 1, "2024-01-01 00:00:06.000"),
    ("BTCUSDT", 110, 1, "2024-01-01 00:01:00.000"),
    ("XRPUSDT", 2, 1, "2024-01-01 00:01:01.000"),
    ("ETHUSDT", 20, 1, "2024-01-01 00:02:02.000"),
    ("XRPUSDT", 3, 1, "2024-01-01 00:02:03.000"),
    ("TEST", 1234.5678, 0.1234, "2024-01-01 00:03:00.000"),
    ("BTCUSDT", 120, 1, "2024-01-01 00:05:00.000"),
    ("BTCUSDT", 120, 1, "2024-01-01 00:05:00.000"),
    ("BTCUSDT", 126, 1, "2024-01-01 00:05:01.000"),
    ("ETHUSDT", 30, 1, "2024-01-01 00:05:02.000"),
    ("XRPUSDT", 4, 1, "2024-01-01 00:05:03.000"),
    ("BTCUSDT", 130, 1, "2024-01-01 00:06:10.000"),
    ("ETHUSDT", 40, 1, "2024-01-01 00:06:11.000"),
    ("XRPUSDT", 5, 1, "2024-01-01 00:06:12.000"),
]


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text):
    return dt.datetime.fromisoformat(text)


def mart(spark, rows=SMALL):
    return spark.createDataFrame([(s, float(p), float(q), ts(t)) for s, p, q, t in rows], MART_TRADES)


def exact(spark, rows=SMALL):
    out = []
    for s, p, q, t in rows:
        when = ts(t)
        out.append((s, f"{p:.8f}", f"{q:.8f}", when, when.year * 100 + when.month))
    return spark.createDataFrame(out, EXACT_TRADES)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_minute_dashboard_drops_incomplete_minutes(spark):
    got = rows_of(dash.minute_dashboard(mart(spark), AS_OF, 1))
    assert got == [
        (naive("2024-01-01 00:00:00"), 101.0, 101.0, 10.0, 10.0, 1.0, 1.0, 91.0, 100.0),
        (naive("2024-01-01 00:05:00"), 122.0, 111.0, 30.0, 20.0, 4.0, 2.5, 92.0, 118.0),
        (naive("2024-01-01 00:06:00"), 130.0, 115.75, 40.0, 25.0, 5.0, 3.0, 90.0, 125.0),
    ]


def test_minute_dashboard_zero_fill_keeps_base_minutes(spark):
    got = rows_of(dash.minute_dashboard(mart(spark), AS_OF, 1, missing="zero"))
    assert len(got) == 4
    assert got[1] == (naive("2024-01-01 00:01:00"), 110.0, 105.5, 0.0, 0.0, 2.0, 1.5, 110.0, 108.0)


def test_ten_second_dashboard_with_short_frame(spark):
    got = rows_of(dash.ten_second_dashboard(exact(spark), AS_OF, 1, frame_rows=2))
    n = None
    body = [r[:9] for r in got]
    assert body == [
        (naive("2024-01-01 00:00:00"), 101.0, 101.0, 10.0, 10.0, 1.0, 1.0, 91.0, 100.0),
        (naive("2024-01-01 00:01:00"), 110.0, 105.5, n, 10.0, 2.0, 1.5, n, 108.0),
        (naive("2024-01-01 00:02:00"), n, 110.0, 20.0, 20.0, 3.0, 2.5, n, n),
        (naive("2024-01-01 00:03:00"), n, n, n, 20.0, n, 3.0, n, n),
        (naive("2024-01-01 00:05:00"), 122.0, 122.0, 30.0, 30.0, 4.0, 4.0, 92.0, 118.0),
        (naive("2024-01-01 00:06:10"), 130.0, 126.0, 40.0, 35.0, 5.0, 4.5, 90.0, 125.0),
    ]
    assert {r[9:] for r in got} == {(7, 4, 5)}


def test_ten_second_dashboard_nan_mode_spoils_frames(spark):
    got = rows_of(dash.ten_second_dashboard(exact(spark), AS_OF, 1, missing="nan", frame_rows=2))
    row1 = got[1]
    assert math.isnan(row1[3]) and math.isnan(row1[4]) and math.isnan(row1[7])
    assert row1[1] == 110.0 and row1[2] == 105.5
    last = got[-1]
    assert last[1:7] == (130.0, 126.0, 40.0, 35.0, 5.0, 4.5)


def ramp(spark, n=130, width=60):
    start = ts("2024-01-01 00:00:00")
    return spark.createDataFrame(
        [("X", start + dt.timedelta(seconds=width * i), float(i)) for i in range(1, n + 1)],
        "symbol string, minute timestamp, price double")


def test_ramp_frames(spark):
    from tickbook.operators.rolling import rolling_mean
    r60 = {int(r.price): r.price_ma for r in rolling_mean(ramp(spark), ["symbol"], "minute", ["price"], 60,
                                                          chunk_rows=60).collect()}
    assert (r60[1], r60[60], r60[61], r60[130]) == (1.0, 30.5, 31.5, 100.5)
    r120 = {int(r.price): r.price_ma for r in rolling_mean(ramp(spark), [], "minute", ["price"], 120,
                                                           chunk_rows=120).collect()}
    assert (r120[1], r120[120], r120[121], r120[130]) == (1.0, 60.5, 61.5, 70.5)


# Frames made up for the test: a control reply, trades with extra keys, another
# event type, bad numbers, a missing field, truncated JSON, unquoted numbers,
# a repeated frame and an unsubscribed symbol.
FRAMES = [
    ('{"result":null,"id":1}', "ignored", None),
    ('{"e":"trade","s":"BTCUSDT","p":"42000.10000000","q":"0.00100000","T":1704067200123}', "accepted", None),
    ('{"e":"trade","E":1,"s":"ETHUSDT","t":77,"p":"2200.50000000","q":"1.50000000","T":1704067201000}',
     "accepted", None),
    ('{"e":"aggTrade","s":"BTCUSDT","p":"1","q":"1","T":1704067202000}', "ignored", None),
    ('{"e":"trade","s":"XRPUSDT","p":"abc","q":"1","T":1704067203000}', "rejected", "bad_number"),
    ('{"e":"trade","s":"XRPUSDT","p":"0.61","T":1704067204000}', "rejected", "missing_field"),
    ('{"e":"trade","s":', "rejected", "bad_json"),
    ('{"e":"trade","s":"XRPUSDT","p":0.62,"q":5,"T":1704067205000}', "accepted", None),
    ('{"e":"trade","s":"BTCUSDT","p":"42000.10000000","q":"0.00100000","T":1704067200123}', "accepted", None),
    ('{"e":"trade","s":"SOLUSDT","p":"100","q":"1","T":1704067206000}', "ignored", None),
]


def frames_and_feed(spark, variant="topic"):
    f = spark.createDataFrame([(i + 1, 7, ts("2024-01-01 00:00:00"), v) for i, (v, _, _) in enumerate(FRAMES)],
                              RAW_FRAMES)
    feed = spark.createDataFrame([(7, "feed", variant, " btcusdt, ETHUSDT ,xrpusdt", ts("2024-01-01 00:00:00"),
                                   None)], FEED_SUBSCRIPTIONS)
    return f, feed


def test_frame_outcomes_and_counts(spark):
    f, feed = frames_and_feed(spark)
    c = ingest.classify(f, feed, trim="all")
    got = {r.frame_id: (r.outcome, r.reason) for r in c.collect()}
    assert got == {i + 1: (o, r) for i, (_, o, r) in enumerate(FRAMES)}
    counts = rows_of(ingest.outcome_counts(c))
    assert counts == [(7, 10, 4, 3, 3)]
    trades = {r.frame_id: tuple(r)[1:] for r in ingest.normalize_trades(c).collect()}
    assert trades[2] == ("BTCUSDT", 42000.1, 0.001, 1704067200123)
    assert trades[3] == ("ETHUSDT", 2200.5, 1.5, 1704067201000)
    assert trades[8] == ("XRPUSDT", 0.62, 5.0, 1704067205000)
    assert trades[9] == trades[2]


def test_exact_variant_keeps_text_and_refuses_unquoted_numbers(spark):
    f, feed = frames_and_feed(spark, variant="direct")
    c = ingest.classify(f, feed, variant="direct", trim="topic", exact=True)
    rows = {r.frame_id: r for r in ingest.exact_mart_rows(c).collect()}
    # " btcusdt" and " ETHUSDT " keep their blanks for direct feeds: only xrpusdt matches.
    assert set(rows) == set()
    out = {r.frame_id: (r.outcome, r.reason) for r in c.collect()}
    assert out[8] == ("rejected", "bad_number")


def test_decode_keeps_number_spelling(spark):
    f = spark.createDataFrame([(1, 1, ts("2024-01-01 00:00:00"),
                                '{"e":"trade","s":"X","p":0.00026536,"q":128012.0,"T":1704067200123}')],
                              RAW_FRAMES)
    assert rows_of(ingest.decode_frames(f)) == [(1, True, "trade", "X", "0.00026536", "128012.0",
                                                 "1704067200123")]


def test_display_zone_converts_once(spark):
    df = spark.createDataFrame([(ts("2024-01-31 22:30:00"),)], "minute timestamp")
    assert rows_of(df.select(display_zone(F.col("minute")))) == [(naive("2024-02-01 01:30:00"),)]


def test_future_trades_are_kept(spark):
    rows = SMALL + [("BTCUSDT", 500, 1, "2024-01-01 02:00:00.000"), ("ETHUSDT", 50, 1, "2024-01-01 02:00:01.000"),
                    ("XRPUSDT", 6, 1, "2024-01-01 02:00:02.000")]
    got = rows_of(dash.minute_dashboard(mart(spark, rows), AS_OF, 1))
    assert got[-1][0] == naive("2024-01-01 02:00:00")


def test_empty_input_keeps_schemas(spark):
    empty_mart = spark.createDataFrame([], MART_TRADES)
    empty_exact = spark.createDataFrame([], EXACT_TRADES)
    m = dash.minute_dashboard(empty_mart, AS_OF, 1)
    t = dash.ten_second_dashboard(empty_exact, AS_OF, 1)
    assert m.count() == 0 and t.count() == 0
    assert len(m.columns) == 9 and len(t.columns) == 12
    assert rows_of(recent_counts(empty_exact, AS_OF, 1)) == [(0, 0, 0)]
    assert rows_of(series_summary(t)) == [(0, None, None, None)]
