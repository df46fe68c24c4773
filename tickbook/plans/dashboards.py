"""The two dashboards and the series they are built from.

One-minute dashboard (double-price mart): per-minute mean prices of a base
symbol and others, each symbol's own 60-bar moving average, and spreads of
the base to each other symbol.

Ten-second dashboard (exact mart, text prices): mean prices per epoch-aligned
10 s bucket over the buckets shared by all symbols, 120-row moving averages
over that shared bucket list, spreads, and last-hour trade counts.

Both frames count rows, not time: a gap does not widen a frame, and the
lookback comes first, so the first averages of a window are over fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.align import add_spreads, align_left, complete_rows, wide_by_minute, zero_fill
from tickbook.operators.bars import minute_bars, pivot_bucket_prices
from tickbook.operators.counts import attach_scalars, recent_counts
from tickbook.operators.rolling import over_last_rows, rolling_mean
from tickbook.schemas import MINUTE_DASHBOARD, TEN_SECOND_DASHBOARD, conform

BASE = "BTCUSDT"
OTHERS = ("ETHUSDT", "XRPUSDT")
SYMBOLS = (BASE, *OTHERS)
NAMES = ("btc", "eth", "xrp")


def symbol_moving_averages(trades: DataFrame, as_of=None, lookback_hours: float = 24,
                           frame_rows: int = 60, symbols: Sequence[str] | None = None) -> DataFrame:
    """Minute bars per symbol with the mean of the symbol's own last ``frame_rows`` bars.

    Returns ``symbol, minute, price, ma``.  Averages are taken before any
    alignment with other symbols, so a minute that is later dropped for a
    missing symbol still feeds the others' averages.
    """
    bars = minute_bars(trades, as_of, lookback_hours, symbols).select("symbol", "minute", "price")
    return rolling_mean(bars, ["symbol"], "minute", ["price"], frame_rows, out_cols=["ma"])


def moving_average_span(trades: DataFrame, as_of=None, lookback_hours: float = 24,
                        frame_rows: int = 60) -> DataFrame:
    """How much time each symbol's bar-count moving average really covers.

    Frames count bars, not minutes, so a "60-minute" average stretches over
    gaps.  Returns ``symbol, minute, ma, bars, span_minutes``: the bars in the
    frame (fewer at the start) and the minutes from the frame's first bar to
    the current one, inclusive.
    """
    bars = minute_bars(trades, as_of, lookback_hours)
    found = over_last_rows(bars.select("symbol", "minute", "price"), ["symbol"], "minute", frame_rows, lambda frame: [
        F.avg("price").over(frame).alias("ma"), F.count(F.lit(1)).over(frame).alias("bars"), F.min("minute").over(frame).alias("first")])
    minutes = (F.unix_seconds("minute") - F.unix_seconds("first")) / 60 + 1
    return found.select("symbol", "minute", "ma", "bars", minutes.cast("bigint").alias("span_minutes"))


def aligned_minutes(trades: DataFrame, as_of=None, lookback_hours: float = 24,
                    frame_rows: int = 60) -> DataFrame:
    """The three symbols' minute bars and averages, one row per minute with any of them."""
    ma = symbol_moving_averages(trades, as_of, lookback_hours, frame_rows, SYMBOLS)
    return wide_by_minute(ma, SYMBOLS, NAMES)


_ALIGNED_COLS = ["minute", "btc_price", "btc_ma", "eth_price", "eth_ma", "xrp_price", "xrp_ma"]


def align_series_left(trades: DataFrame, as_of=None, lookback_hours: float = 24) -> DataFrame:
    """Every minute where the base has a bar, others' bars and averages NULL where absent."""
    return align_left(aligned_minutes(trades, as_of, lookback_hours), "btc").select(*_ALIGNED_COLS)


def complete_minutes(trades: DataFrame, as_of=None, lookback_hours: float = 24) -> DataFrame:
    """Aligned minutes in which the base and every other symbol have a bar."""
    return complete_rows(aligned_minutes(trades, as_of, lookback_hours), NAMES).select(*_ALIGNED_COLS)


def minute_dashboard(trades: DataFrame, as_of=None, lookback_hours: float = 24,
                     missing: str = "drop", frame_rows: int = 60) -> DataFrame:
    """The one-minute dashboard, ascending by minute.

    ``missing="drop"`` keeps minutes where all three symbols have a bar.
    ``missing="zero"`` keeps every base minute and shows an absent symbol's
    price and average as 0, the literal behaviour of an outer join without
    NULLs; the averages themselves never include such zeros.
    """
    bars = minute_bars(trades, as_of, lookback_hours, SYMBOLS)
    return minute_dashboard_from_bars(bars, lookback_hours, missing, frame_rows)


def minute_dashboard_from_bars(bars: DataFrame, lookback_hours: float = 24, missing: str = "drop",
                               frame_rows: int = 60) -> DataFrame:
    """The one-minute dashboard from minute bars ``symbol, minute, price``.

    The bars must already be limited to the lookback; other symbols are
    ignored.  Used directly by serving jobs that keep merged bars.
    """
    bars = bars.where(F.col("symbol").isin(list(SYMBOLS))).select("symbol", "minute", "price")
    ma = rolling_mean(bars, ["symbol"], "minute", ["price"], frame_rows, out_cols=["ma"])
    wide = wide_by_minute(ma, SYMBOLS, NAMES)
    if missing == "drop":
        wide = complete_rows(wide, NAMES)
    elif missing == "zero":
        wide = zero_fill(align_left(wide, "btc"), NAMES[1:])
    else:
        raise ValueError(f"missing must be 'drop' or 'zero', not {missing!r}")
    wide = add_spreads(wide, "btc", NAMES[1:])
    return conform(wide, MINUTE_DASHBOARD).orderBy("minute")


def ten_second_bars(exact: DataFrame, as_of=None, lookback_hours: float = 24) -> DataFrame:
    """One row per 10 s bucket with any trade: ``minute, btc_price, eth_price, xrp_price``."""
    return pivot_bucket_prices(exact, as_of, lookback_hours, SYMBOLS, NAMES, 10)


def shared_bucket_averages(exact: DataFrame, as_of=None, lookback_hours: float = 24,
                           frame_rows: int = 120, missing: str = "null") -> DataFrame:
    """Ten-second bars with moving averages over the shared bucket list.

    A bucket a symbol missed still takes a slot in the frame.  With
    ``missing="null"`` it adds no value; with ``missing="nan"`` its price is
    NaN, which spoils every average whose frame holds it.
    """
    return _shared_averages(ten_second_bars(exact, as_of, lookback_hours), lookback_hours, frame_rows, missing)


def _shared_averages(bars: DataFrame, lookback_hours: float, frame_rows: int, missing: str) -> DataFrame:
    prices = [f"{n}_price" for n in NAMES]
    if missing == "nan":
        bars = bars.select("minute", *[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) for c in prices])
    elif missing != "null":
        raise ValueError(f"missing must be 'null' or 'nan', not {missing!r}")
    out = rolling_mean(bars, [], "minute", prices, frame_rows, out_cols=[f"{n}_ma" for n in NAMES])
    return out.select("minute", *[c for n in NAMES for c in (f"{n}_price", f"{n}_ma")])


def last_hour_counts(exact: DataFrame, as_of=None) -> DataFrame:
    """Trades of each dashboard symbol in the hour before ``as_of`` onward; one row."""
    return recent_counts(exact, as_of, 1, SYMBOLS, NAMES)


def ten_second_dashboard(exact: DataFrame, as_of=None, lookback_hours: float = 24,
                         missing: str = "null", frame_rows: int = 120) -> DataFrame:
    """The ten-second dashboard, ascending by bucket start (named ``minute``)."""
    return ten_second_dashboard_from_bars(ten_second_bars(exact, as_of, lookback_hours),
                                          last_hour_counts(exact, as_of), lookback_hours, missing, frame_rows)


def ten_second_dashboard_from_bars(bars: DataFrame, counts: DataFrame, lookback_hours: float = 24,
                                   missing: str = "null", frame_rows: int = 120) -> DataFrame:
    """The ten-second dashboard from bucket bars ``minute, btc_price, eth_price,
    xrp_price`` (already limited to the lookback) and the one-row counts."""
    ma = _shared_averages(bars, lookback_hours, frame_rows, missing)
    ma = add_spreads(ma, "btc", NAMES[1:])
    out = attach_scalars(ma, counts)
    return conform(out, TEN_SECOND_DASHBOARD).orderBy("minute")
