"""Consumer progress with incomplete commits; all commits are made up for the test."""

from test_golden import ts
from tickbook.operators.offsets import consumer_lag, pending_messages
from tickbook.schemas import OFFSET_COMMITS, TRADE_MESSAGES


def test_commits_without_partition_or_offset_say_nothing(spark):
    at = lambda minute: ts(f"2024-01-01 00:0{minute}:00")
    commits = spark.createDataFrame([
        ("a", 0, 3, at(1)), ("a", 0, None, at(2)), ("a", None, 9, at(3)), ("b", None, 5, at(1))], OFFSET_COMMITS)
    messages = spark.createDataFrame([(i, i % 2, i // 2, at(1), "{}") for i in range(10)], TRADE_MESSAGES)
    lag = {tuple(r) for r in consumer_lag(messages, commits).collect()}
    assert lag == {("a", 0, 3, 5, 2), ("a", 1, 0, 5, 5), ("b", 0, 0, 5, 5), ("b", 1, 0, 5, 5)}
    assert pending_messages(messages, commits).count() == 17
