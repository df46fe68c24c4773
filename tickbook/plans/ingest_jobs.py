"""Ingest jobs over stored frames, messages and consumer progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import ingest, offsets
from tickbook.sources.tables import read_table


def _frames(spark, d):
    return read_table(spark, d, "raw_frames")


def _feeds(spark, d):
    return read_table(spark, d, "feed_subscriptions")


def decode_raw_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_frames(_frames(spark, tables_dir))


def classify_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = ingest.classify(_frames(spark, tables_dir), _feeds(spark, tables_dir), trim="all")
    return c.select("frame_id", "outcome", "reason")


def trade_event_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.trade_frames(_frames(spark, tables_dir))


def feed_symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_symbols(_feeds(spark, tables_dir), trim="topic")


def subscription_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.subscribed_trade_frames(_frames(spark, tables_dir), _feeds(spark, tables_dir))


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = ingest.classify(_frames(spark, tables_dir), _feeds(spark, tables_dir), trim="all")
    return ingest.normalize_trades(c)


def normalize_trades_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_trades_exact(_frames(spark, tables_dir))


def ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = ingest.classify(_frames(spark, tables_dir), _feeds(spark, tables_dir), trim="all")
    return ingest.outcome_counts(c)


def decode_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = ingest.decode_messages(read_table(spark, tables_dir, "trade_messages"))
    return d.select("message_id", "decoded", "symbol", "price", "quantity", "trade_time")


def encode_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.encode_messages(read_table(spark, tables_dir, "mart_trades"))


def exact_prices_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbook.functions.numbers import decimal_text_to_double
    e = read_table(spark, tables_dir, "exact_trades")
    return e.select("*", decimal_text_to_double(F.col("price")).alias("price_value"),
                    decimal_text_to_double(F.col("quantity")).alias("quantity_value"))


def resume_consumer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.pending_messages(read_table(spark, tables_dir, "trade_messages"),
                                    read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(read_table(spark, tables_dir, "trade_messages"),
                                read_table(spark, tables_dir, "offset_commits"))


def feed_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: accepted trades and how long after their trade time they landed."""
    from tickbook.operators.monitoring import delivery_delay
    c = ingest.classify(_frames(spark, tables_dir), _feeds(spark, tables_dir), trim="all")
    return delivery_delay(c)


def repeated_frame_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: frames, distinct texts and repeats of an earlier text."""
    from tickbook.operators.monitoring import repeated_texts
    return repeated_texts(_frames(spark, tables_dir))


def unsubscribed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and symbol: trade frames ignored because the feed does not subscribe to it."""
    c = ingest.classify(_frames(spark, tables_dir), _feeds(spark, tables_dir), trim="all")
    return ingest.unsubscribed_symbols(c)
