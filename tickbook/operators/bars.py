"""Trade selection and time-bucketed bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numbers import decimal_text_to_double
from tickbook.functions.timecols import (cutoff_yyyymm, floor_to_minute, floor_to_seconds,
                                          lookback_cutoff)


def lookback_filter(trades: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Trades with ``trade_time >= as_of - hours``: inclusive, no upper bound.

    On a table with a ``yyyymm`` month column the same bound is also applied to
    it, so a month-partitioned store reads only the partitions at or after the
    cutoff's month.
    """
    out = trades.where(F.col("trade_time") >= lookback_cutoff(as_of, hours))
    if "yyyymm" in trades.columns:
        out = out.where(F.col("yyyymm") >= cutoff_yyyymm(as_of, hours))
    return out


def symbol_series(trades: DataFrame, symbol: str = "BTCUSDT") -> DataFrame:
    """One symbol's trades; the symbol matches exactly (case and blanks count)."""
    return trades.where(F.col("symbol") == F.lit(symbol))


def trade_buckets(trades: DataFrame) -> DataFrame:
    """Each trade with its UTC minute start and its epoch-aligned 10 s bucket start."""
    return trades.select("symbol", "trade_time",
                         floor_to_minute("trade_time").alias("minute"),
                         floor_to_seconds("trade_time", 10).alias("bucket_10s"))


def minute_bars(trades: DataFrame, as_of=None, lookback_hours: float = 24,
                symbols: Sequence[str] | None = None) -> DataFrame:
    """Unweighted mean price per symbol and UTC minute over a lookback.

    Returns ``symbol, minute, price, trades``.  Minutes without trades give no
    row; a NaN price makes its bar NaN.  The aggregation is partial before the
    shuffle, so only bars move between executors, and a hot symbol is spread
    over as many groups as it has minutes.
    """
    t = lookback_filter(trades, as_of, lookback_hours)
    if symbols is not None:
        t = t.where(F.col("symbol").isin(list(symbols)))
    return (t.groupBy("symbol", floor_to_minute("trade_time").alias("minute"))
            .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("trades")))


def pivot_bucket_prices(exact: DataFrame, as_of=None, lookback_hours: float = 24,
                        symbols: Sequence[str] = ("BTCUSDT", "ETHUSDT", "XRPUSDT"),
                        names: Sequence[str] = ("btc", "eth", "xrp"),
                        bucket_seconds: int = 10) -> DataFrame:
    """One row per bucket holding any trade, one mean-price column per symbol.

    Price text that is not a finite decimal number counts as missing.  Buckets
    holding only other symbols still appear, with NULL prices; so there is no
    symbol filter before the aggregation.
    """
    t = lookback_filter(exact, as_of, lookback_hours)
    px = decimal_text_to_double(F.col("price"))
    aggs = [F.avg(F.when(F.col("symbol") == s, px)).alias(f"{n}_price") for s, n in zip(symbols, names)]
    return t.groupBy(floor_to_seconds("trade_time", bucket_seconds).alias("minute")).agg(*aggs)
