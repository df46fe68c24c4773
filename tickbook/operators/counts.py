"""Activity counts and table sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.bars import lookback_filter


def recent_counts(trades: DataFrame, as_of=None, hours: float = 1,
                  symbols: Sequence[str] = ("BTCUSDT", "ETHUSDT", "XRPUSDT"),
                  names: Sequence[str] = ("btc", "eth", "xrp")) -> DataFrame:
    """Trades per symbol since ``as_of - hours`` (no upper bound), as one row.

    Symbols match exactly; every row counts, whatever its price.  A global
    aggregate always yields exactly one row, zeros when nothing matches.
    """
    t = lookback_filter(trades, as_of, hours)
    return t.agg(*[F.count_if(F.col("symbol") == s).cast("bigint").alias(f"{n}_count")
                   for s, n in zip(symbols, names)])


def counts_by_asset(counts: DataFrame, names: Sequence[str] = ("btc", "eth", "xrp"),
                    labels: Sequence[str] = ("BTC", "ETH", "XRP")) -> DataFrame:
    """Reshape the one-row counts into ``(Cryptocurrency, Count)`` rows."""
    pairs = [F.struct(F.lit(lbl).alias("Cryptocurrency"),
                      F.coalesce(F.col(f"{n}_count"), F.lit(0)).cast("bigint").alias("Count"))
             for n, lbl in zip(names, labels)]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    The row is evaluated once as a scalar subquery and inlined as a constant;
    more than one row is an error, so nothing grows with the data.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    out = df.withColumn("_s", packed)
    return out.select(*df.columns, *[F.col(f"_s.{c}").alias(c) for c in one_row.columns])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table; every row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
