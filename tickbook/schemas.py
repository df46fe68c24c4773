"""Schemas of the stored tables and of the dashboard results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TS = T.TimestampType()

# Raw exchange frames as landed from live connections.
RAW_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", TS),
    T.StructField("value", T.StringType()),
])

# The trade topic: one unkeyed JSON message per trade.
TRADE_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("published_at", TS),
    T.StructField("value", T.StringType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", TS),
])

# Mart of the topic variant: double prices.
MART_TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("trade_time", TS),
])

# Mart of the direct variant: prices kept as the exchange's decimal text.
EXACT_TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("trade_time", TS),
    T.StructField("yyyymm", T.IntegerType()),
])

# The Parquet archive, flattened: one row per archived trade.
LAKE_TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("trade_time", TS),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("object_name", T.StringType()),
])

FEED_SUBSCRIPTIONS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("started_at", TS),
    T.StructField("stopped_at", TS),
])

TABLES = {
    "raw_frames": RAW_FRAMES,
    "trade_messages": TRADE_MESSAGES,
    "offset_commits": OFFSET_COMMITS,
    "mart_trades": MART_TRADES,
    "exact_trades": EXACT_TRADES,
    "lake_trades": LAKE_TRADES,
    "feed_subscriptions": FEED_SUBSCRIPTIONS,
}

# Rejected frames, kept instead of a log line.
REJECTS = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_D = T.DoubleType()
_L = T.LongType()

# Result of the one-minute dashboard, in column order.
MINUTE_DASHBOARD = T.StructType([
    T.StructField("minute", TS),
    T.StructField("btc_price", _D), T.StructField("btc_ma", _D),
    T.StructField("eth_price", _D), T.StructField("eth_ma", _D),
    T.StructField("xrp_price", _D), T.StructField("xrp_ma", _D),
    T.StructField("btc_eth_spread", _D), T.StructField("btc_xrp_spread", _D),
])

# Result of the ten-second dashboard: the minute columns plus last-hour counts.
TEN_SECOND_DASHBOARD = T.StructType(MINUTE_DASHBOARD.fields + [
    T.StructField("btc_count", _L), T.StructField("eth_count", _L), T.StructField("xrp_count", _L),
])


class MissingColumnError(ValueError):
    """A result lacks a column its fixed schema requires."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, in order and type.

    A missing column raises :class:`MissingColumnError`; it is never filled
    with NULL.  Types are cast, so an empty result keeps the full schema.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"result lacks required columns: {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def check_stored(stored: DataFrame, schema: T.StructType) -> list[T.StructField]:
    """The columns of a stored result, which must be those of ``schema`` in order and type."""
    if missing := [f.name for f in schema.fields if f.name not in stored.columns]:
        raise MissingColumnError(f"result lacks required columns: {missing}")
    found = [(f.name, f.dataType) for f in stored.schema.fields]
    if found != [(f.name, f.dataType) for f in schema.fields]:
        raise TypeError(f"result has columns {found}, not those of {schema.simpleString()}")
    return stored.schema.fields
