"""Headline views of a dashboard series: newest row, first and last rows,
recent rows and a size summary.  None of them gathers the series in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.timecols import utc_text


def latest_row(series: DataFrame, order_col: str = "minute") -> DataFrame:
    """The row with the greatest ``order_col`` (a per-partition top-1, then a merge)."""
    return series.orderBy(F.col(order_col).desc()).limit(1)


def first_last_rows(series: DataFrame, order_col: str = "minute") -> DataFrame:
    """Rows 'first' and 'last' of the series, all columns unchanged.

    ``min_by`` and ``max_by`` are partial aggregates, so each task keeps one
    candidate row.  An empty series gives no rows.
    """
    cols = series.columns
    row = F.struct(*cols)
    ends = series.agg(F.min_by(row, F.col(order_col)).alias("first"),
                      F.max_by(row, F.col(order_col)).alias("last"))
    pairs = F.array(F.struct(F.lit("first").alias("position"), F.col("first").alias("r")),
                    F.struct(F.lit("last").alias("position"), F.col("last").alias("r")))
    return (ends.select(F.explode(pairs).alias("p"))
            .where(F.col("p.r").isNotNull())
            .select(F.col("p.position").alias("position"), *[F.col(f"p.r.{c}").alias(c) for c in cols]))


def recent_rows(series: DataFrame, n: int = 100, order_col: str = "minute") -> DataFrame:
    """The ``n`` newest rows, oldest first, with the bucket start as UTC text."""
    top = series.orderBy(F.col(order_col).desc()).limit(n)
    rest = [c for c in series.columns if c != order_col]
    return (top.orderBy(order_col)
            .select(utc_text(F.col(order_col)).alias(f"{order_col}_text"), *rest))


def series_summary(series: DataFrame, order_col: str = "minute") -> DataFrame:
    """One row: row count, first and last bucket, and the span in whole seconds."""
    s = series.agg(F.count(F.lit(1)).alias("row_count"),
                   F.min(order_col).alias("first_minute"),
                   F.max(order_col).alias("last_minute"))
    span = F.floor((F.unix_micros("last_minute") - F.unix_micros("first_minute")) / 1_000_000)
    return s.select(F.col("row_count").cast("bigint"), "first_minute", "last_minute",
                    span.cast("bigint").alias("span_seconds"))
