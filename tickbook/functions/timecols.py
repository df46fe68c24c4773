"""Time expressions.

Buckets are computed from epoch microseconds, so they are aligned to the UTC
epoch whatever the session time zone is.  Calendar fields (year, month, text)
are taken from the UTC wall clock explicitly for the same reason.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000
# Epoch milliseconds that fit a TIMESTAMP, which counts microseconds in 64 bits.
_MAX_MS = (2 ** 63 - 1) // 1000


def as_of_instant(as_of) -> datetime | None:
    """Normalise an as-of argument to an aware UTC datetime (None stays None).

    Accepts a datetime (naive means UTC) or ISO-8601 text.
    """
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def lookback_cutoff(as_of, hours: float) -> Column:
    """``as_of - hours`` as a TIMESTAMP literal; ``as_of=None`` means now.

    A literal (or a constant-folded ``current_timestamp``) lets the filter on it
    reach the Parquet scan.
    """
    instant = as_of_instant(as_of)
    if instant is None:
        return F.current_timestamp() - F.make_dt_interval(secs=F.lit(round(hours * 3600, 6)))
    return F.lit(instant - timedelta(hours=hours))


def cutoff_yyyymm(as_of, hours: float) -> Column:
    """Integer year*100+month (UTC) of the lookback cutoff, for partition pruning."""
    instant = as_of_instant(as_of)
    if instant is None:
        return yyyymm_of(lookback_cutoff(None, hours))
    c = instant - timedelta(hours=hours)
    return F.lit(c.year * 100 + c.month)


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket, ``seconds`` wide, that holds ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = F.lit(seconds * _MICROS).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, width))


def floor_to_minute(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return floor_to_seconds(ts, 60)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP; values that no TIMESTAMP can hold give NULL."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def _utc_wall(ts: Column) -> Column:
    # TIMESTAMP -> TIMESTAMP_NTZ holding the UTC wall clock, whatever the session zone.
    return F.convert_timezone(None, F.lit("UTC"), ts)


def yyyymm_of(ts: Column) -> Column:
    """year * 100 + month of ``ts`` in UTC, as INT."""
    w = _utc_wall(ts)
    return (F.year(w) * 100 + F.month(w)).cast("int")


def month_keys(ts: Column) -> tuple[Column, Column]:
    """Zero-padded UTC year and month text of ``ts``; unknown keys when it is NULL."""
    w = _utc_wall(ts)
    year = F.coalesce(F.date_format(w, "yyyy"), F.lit("unknown_year"))
    month = F.coalesce(F.date_format(w, "MM"), F.lit("unknown_month"))
    return year, month


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of ``ts``."""
    return F.to_date(_utc_wall(ts))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of the UTC wall clock of ``ts``."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd HH:mm:ss")


def display_zone(ts: Column, zone: str = "Europe/Moscow") -> Column:
    """Wall-clock time of the instant ``ts`` in ``zone``, as TIMESTAMP_NTZ.

    Converts once; the instant used for computation is left unchanged.
    """
    return F.convert_timezone(None, F.lit(zone), ts)
