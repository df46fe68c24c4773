"""Generated odd inputs: Spark parsing agrees with the row-at-a-time version."""

import json
import random

import pytest
from pyspark.sql import functions as F

import brute
from tickbook.functions.numbers import decimal_text_to_double
from tickbook.operators import ingest
from tickbook.schemas import RAW_FRAMES

EDGE_TEXTS = ["1", "1.", ".5", "+1", "-0", "1e5", "1E-5", "1e", "e5", ".", "-", "+", "1.2.3", "12,5", "abc",
              "", " ", " 42 ", "\t7\n", "NaN", "nan", "Infinity", "-Infinity", "inf", "1e999", "-1e999",
              "0x10", "1_000", "00012", "1.5d", "1.5f", "١٢", "4e-400", "9" * 400]


def random_texts(n, seed):
    rnd = random.Random(seed)
    alphabet = "0123456789+-.eE ,x"
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(n)]


@pytest.mark.parametrize("blanks", [False, True])
def test_decimal_text(spark, blanks):
    texts = EDGE_TEXTS + random_texts(600, 3)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text_to_double(F.col("t"), allow_blanks=blanks)).collect()]
    want = [brute.decimal_text(t, blanks=blanks) for t in texts]
    assert got == want


def random_value(rnd, depth=0):
    kind = rnd.choice(["str", "num", "int", "big", "null", "bool", "nan", "arr", "obj", "numtext"])
    if kind == "str":
        return json.dumps(rnd.choice(["trade", "aggTrade", "BTCUSDT", " btcusdt ", "", "42.5", "1e999", "x\"y"]))
    if kind == "num":
        return rnd.choice(["0.62", "128012.0", "0.00026536", "-3.5", "1e-7", "2.5E3", "1e999"])
    if kind == "int":
        return str(rnd.randint(-10**13, 10**13))
    if kind == "big":
        return "123456789012345678901234"
    if kind == "null":
        return "null"
    if kind == "bool":
        return rnd.choice(["true", "false"])
    if kind == "nan":
        return rnd.choice(["NaN", "Infinity", "-Infinity"])
    if kind == "numtext":
        return json.dumps(rnd.choice([" 42 ", "NaN", "12,5", "1.2.3", "-", "7"]))
    if depth > 1:
        return "1"
    if kind == "arr":
        return "[" + ",".join(random_value(rnd, depth + 1) for _ in range(rnd.randint(0, 2))) + "]"
    return "{" + ",".join(f'"{k}":{random_value(rnd, depth + 1)}' for k in rnd.sample("espqTE", 2)) + "}"


def random_frames(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        keys = rnd.sample(["e", "s", "p", "q", "T", "E", "t", "x"], rnd.randint(0, 6))
        body = "{" + ", ".join(f'"{k}": {random_value(rnd)}' for k in keys) + "}"
        roll = rnd.random()
        if roll < 0.05:
            body = body[: rnd.randint(0, len(body))]  # truncated
        elif roll < 0.08:
            body = "[" + body + "]"
        elif roll < 0.1:
            body = None
        out.append((i, 1, None, body))
    return out


def test_generated_frames_classify_and_decode(spark):
    # Frames made up for the test: random keys, value types, truncation and wrapping.
    rows = random_frames(1500, 11)
    frames = spark.createDataFrame(rows, RAW_FRAMES)
    feeds = spark.createDataFrame([(1, "f", "topic", "btcusdt,ethusdt", None, None)],
                                  "feed_id bigint, feed_name string, variant string, symbols string, "
                                  "started_at timestamp, stopped_at timestamp")
    subs = brute.subscription("btcusdt,ethusdt", "topic", True)
    got = {r.frame_id: (r.outcome, r.reason) for r in ingest.classify(frames, feeds, trim="all").collect()}
    want = {i: brute.classify(v, subs)[:2] for i, _, _, v in rows}
    assert got == want
    got_dec = {r.frame_id: tuple(r)[1:] for r in ingest.decode_frames(frames).collect()}
    bad = {i: (got_dec[i], brute.decode_frame(v)) for i, _, _, v in rows if got_dec[i] != brute.decode_frame(v)}
    # Arrays and objects may be spelled differently; scalars must agree exactly.
    for i, (g, w) in bad.items():
        for a, b in zip(g, w):
            if a != b:
                assert a is not None and b is not None and a.startswith(("[", "{"))
