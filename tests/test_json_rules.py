"""Frame and message rules agree with a brute-force row-at-a-time version."""

import datetime
import math

import pytest

import brute
from tickbook.plans import ingest_jobs as ij

UTC = datetime.timezone.utc


def _ms(ts):
    return None if ts is None else int(ts.replace(tzinfo=UTC).timestamp() * 1000)


def _n(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def frames(spark, tables):
    return spark.read.parquet(f"{tables}/raw_frames.parquet").collect()


@pytest.fixture(scope="module")
def feeds(spark, tables):
    return {r.feed_id: (r.symbols, r.variant) for r in
            spark.read.parquet(f"{tables}/feed_subscriptions.parquet").collect()}


def test_classify_frames(spark, tables, frames, feeds):
    got = {r.frame_id: (r.outcome, r.reason) for r in ij.classify_frames(spark, tables).collect()}
    want = {f.frame_id: brute.classify(f.value, brute.subscription(*feeds[f.feed_id], True))[:2]
            for f in frames}
    assert got == want


def test_decode_raw_frames(spark, tables, frames):
    got = {r.frame_id: tuple(r)[1:] for r in ij.decode_raw_frames(spark, tables).collect()}
    assert got == {f.frame_id: brute.decode_frame(f.value) for f in frames}


def test_normalize_trades(spark, tables, frames, feeds):
    got = {r.frame_id: (r.symbol, r.price, r.quantity, r.trade_time)
           for r in ij.normalize_trades(spark, tables).collect()}
    want = {}
    for f in frames:
        outcome, _, vals = brute.classify(f.value, brute.subscription(*feeds[f.feed_id], True))
        if outcome == "accepted":
            want[f.frame_id] = vals
    assert got == want


def test_normalize_trades_exact(spark, tables, frames):
    got = {r.frame_id: (r.symbol, r.price, r.quantity, _ms(r.trade_time))
           for r in ij.normalize_trades_exact(spark, tables).collect()}
    want = {}
    for f in frames:
        o = brute.loads(f.value)
        if o is None:
            continue
        e, s, p, q, t = (o.get(k) for k in ("e", "s", "p", "q", "T"))
        if (isinstance(e, str) and not brute.is_num(e) and e == "trade" and isinstance(s, str)
                and not brute.is_num(s) and brute.decimal_text(p) is not None
                and brute.decimal_text(q) is not None and brute.is_int(t)):
            want[f.frame_id] = (s, p, q, int(t))
    assert got == want


def test_ingest_counters(spark, tables, frames, feeds):
    got = {r.feed_id: tuple(r)[1:] for r in ij.ingest_counters(spark, tables).collect()}
    want = {}
    for f in frames:
        o = brute.classify(f.value, brute.subscription(*feeds[f.feed_id], True))[0]
        t, a, r, i = want.get(f.feed_id, (0, 0, 0, 0))
        want[f.feed_id] = (t + 1, a + (o == "accepted"), r + (o == "rejected"), i + (o == "ignored"))
    assert got == want
    assert all(t == a + r + i for t, a, r, i in got.values())


def test_trade_event_filter(spark, tables, frames):
    got = {r.frame_id for r in ij.trade_event_filter(spark, tables).collect()}
    want = set()
    for f in frames:
        o = brute.loads(f.value)
        if o is not None and isinstance(o.get("e"), str) and not brute.is_num(o["e"]) and o["e"] == "trade":
            want.add(f.frame_id)
    assert got == want


def test_subscription_filter(spark, tables, frames, feeds):
    got = {tuple(r) for r in ij.subscription_filter(spark, tables).collect()}
    want = set()
    for f in frames:
        o = brute.loads(f.value)
        if o is None or not (isinstance(o.get("e"), str) and o["e"] == "trade" and not brute.is_num(o["e"])):
            continue
        s = o.get("s")
        if isinstance(s, str) and not brute.is_num(s) and \
                s.lower() in brute.subscription(*feeds[f.feed_id], False):
            want.add((f.frame_id, f.feed_id, s))
    assert got == want


def test_decode_trade_messages(spark, tables):
    msgs = spark.read.parquet(f"{tables}/trade_messages.parquet").collect()
    got = {r.message_id: (r.decoded, r.symbol, _n(r.price), _n(r.quantity), _ms(r.trade_time))
           for r in ij.decode_trade_messages(spark, tables).collect()}
    want = {m.message_id: tuple(_n(x) for x in brute.decode_message(m.value)) for m in msgs}
    assert got == want


def test_encode_then_decode_is_identity(spark, tables):
    enc = ij.encode_trade_messages(spark, tables)
    rows = [brute.decode_message(r.value) for r in enc.collect()]
    assert all(r[0] for r in rows)
    mart = spark.read.parquet(f"{tables}/mart_trades.parquet").collect()
    want = sorted(((m.symbol, _n(m.price), _n(m.quantity), _ms(m.trade_time)) for m in mart), key=repr)
    got = sorted(((r[1], _n(r[2]), _n(r[3]), r[4]) for r in rows), key=repr)
    assert got == want


def test_feed_delivery_delay(spark, tables, frames, feeds):
    got = {r.feed_id: tuple(r)[1:] for r in ij.feed_delivery_delay(spark, tables).collect()}
    acc = {}
    for f in frames:
        outcome, _, vals = brute.classify(f.value, brute.subscription(*feeds[f.feed_id], True))
        if outcome == "accepted":
            acc.setdefault(f.feed_id, []).append(_ms(f.received_at) - vals[3])
    want = {k: (len(d), sum(x > 60_000 for x in d), sum(d) / len(d), max(d), sum(x < 0 for x in d))
            for k, d in acc.items()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][3:] == want[k][3:]
        assert abs(got[k][2] - want[k][2]) < 1e-6


def test_unsubscribed_symbols(spark, tables, frames, feeds):
    got = {(r.feed_id, r.symbol): r.frames for r in ij.unsubscribed_symbols(spark, tables).collect()}
    want = {}
    for f in frames:
        subs = brute.subscription(*feeds[f.feed_id], True)
        outcome, _, _ = brute.classify(f.value, subs)
        o = brute.loads(f.value)
        if outcome == "ignored" and o is not None and o.get("e") == "trade" and not brute.is_num(o["e"]):
            s = o.get("s")
            text = s if isinstance(s, str) and not brute.is_num(s) else brute.raw_text(s)
            if s is not None and text.lower() not in subs:
                want[(f.feed_id, text)] = want.get((f.feed_id, text), 0) + 1
    assert got == want and len(got) > 0


def test_number_spelling_beside_deeply_nested_members(spark):
    """Made-up frames; the nested member has the same key and an equal value."""
    from tickbook.functions.jsoncols import with_json_fields, with_number_tokens
    deep = '{"p":1.00,"a":{"p":1.0,"b":[{"c":{"d":{"e":{"f":"]}"}}}}]}}'
    texts = spark.createDataFrame([(deep,), ('{"p":1.00,"s":"{["}',), ('{"p":1.00}',)], "text string")
    found = with_number_tokens(with_json_fields(texts, "text", ["p"]), "text", ["p"])
    assert [r["_json_p_tok"] for r in found.collect()] == ["1.00"] * 3


def test_many_brackets_take_no_long_time(spark):
    """Made-up frames of 1 MB: brackets without end, and 900 levels that end."""
    import time

    from tickbook.functions.jsoncols import with_json_fields, with_number_tokens
    deep = "[" * 900 + "]" * 900
    frames = ['{"p":1.00,"a":' + "[" * 1_000_000, '{"p":1.00,"a":[' + ",".join([deep] * 50) + ']}', '{"p":1.00,"a":[' + "[1]," * 250_000 + "1]}"]
    started = time.monotonic()
    texts = spark.createDataFrame([(f,) for f in frames], "text string")
    found = with_number_tokens(with_json_fields(texts, "text", ["p"]), "text", ["p"]).select("_json_p_tok").collect()
    assert [r[0] for r in found] == [None, "1.00", "1.00"]
    assert time.monotonic() - started < 60
