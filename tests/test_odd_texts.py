"""Rules for texts that the sample tables rarely hold; all texts are made up for the tests."""

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_text_to_double
from tickbook.functions.timecols import lookback_cutoff
from tickbook.operators import ingest, monitoring, offsets

TRADE = '{"e":"trade","s":"BTCUSDT","p":"1.50","q":"2","T":%s}'
TEXTS = [
    '{"e":"trade"} ping', '{ } ping {"e":"x"}', '{"e":"a"}{"e":"b"}', '{"e":"a"},{"e":"b"}', '{"e":"a"}]', '[{"e":"a"}]',
    '{"e":"a"', '{"e":"a"}\n', ' \t{"e":"a"} ', "", " ", "null", "5", '"text"', "{}", "[]", '{"e":{"e":"inner"}}', None,
    '{"o":{"p":1.0},"p":1.00}', '{"p":1.00,"o":{"p":1.0}}', '{"o":[{"p":1.0},{"a":[1]}],"s":"{\\"p\\":1}","p":1.000}',
    '{"s":"a}{[\\\\","p":10.0}', TRADE % 1706500000000,
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(i, 1, dt.datetime(2024, 2, 1), t) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "frame_id long, feed_id long, received_at timestamp, value string")


@pytest.fixture(scope="module")
def feeds(spark):
    return spark.createDataFrame([(1, "a", "direct", "btcusdt")], "feed_id long, feed_name string, variant string, symbols string")


def test_only_a_lone_object_is_decoded(frames):
    got = {r.frame_id: tuple(r)[1:] for r in ingest.decode_frames(frames).collect()}
    assert got == {i: brute.decode_frame(t) for i, t in enumerate(TEXTS)}


def test_number_text_is_matched_to_its_end(spark):
    texts = ["42", "42\n", "42 ", "\n42", "4e1", "1.2.3"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [tuple(r) for r in df.orderBy("i").select(decimal_text_to_double(F.col("t")),
                                                    decimal_text_to_double(F.col("t"), allow_blanks=True)).collect()]
    assert got == [(42, 42), (None, 42), (None, 42), (None, 42), (40, 40), (None, None)]


def test_subscriptions_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\tBTCusdt\n, ethusdt ,,",)], "s string")
    assert df.select(ingest.subscription_entries(F.col("s"), True)).first()[0] == ["btcusdt", "ethusdt"]


def test_extreme_times_stop_nothing(spark, frames, feeds):
    times = [2 ** 63 - 1, -2 ** 63, 253402300800000]  # the last is the year 10000
    rows = [(i, 1, dt.datetime(2024, 2, 1), TRADE % t) for i, t in enumerate(times)]
    classified = ingest.classify(spark.createDataFrame(rows, frames.schema), feeds, exact=True)
    assert [r.trade_time_ms for r in classified.orderBy("frame_id").collect()] == times
    assert ingest.exact_mart_rows(classified).count() == 3
    assert monitoring.delivery_delay(classified).first()["trades"] == 3
    messages = ingest.encode_messages(ingest.normalize_trades(classified)).collect()
    assert sorted(int(r.value.rsplit(":", 1)[1][:-1]) for r in messages) == sorted(times)


def test_half_hours_count_without_an_instant(spark):
    gap = spark.range(1).select(F.current_timestamp() - lookback_cutoff(None, 0.5)).first()[0]
    assert gap == dt.timedelta(minutes=30)


def test_no_single_message_is_shuffled_for_resume_points(spark):
    messages = spark.range(1000).select(F.col("id").alias("message_id"), (F.col("id") % 3).cast("int").alias("topic_partition"),
                                        F.floor(F.col("id") / 3).alias("partition_offset"))
    commits = spark.createDataFrame([("g", 0, 10, dt.datetime(2024, 1, 1)), ("g", 0, 5, dt.datetime(2024, 1, 2)),
                                     ("h", 1, 7, dt.datetime(2024, 1, 1))],
                                    "group_name string, topic_partition int, committed_offset long, committed_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lag = offsets.consumer_lag(messages, commits)
        assert "Join" not in lag._jdf.queryExecution().optimizedPlan().toString()
        got = {(r.group_name, r.topic_partition): (r.resume_offset, r.lag) for r in lag.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got[("g", 0)] == (5, 329) and got[("h", 1)] == (7, 326) and got[("g", 2)] == (0, 333) and len(got) == 6
