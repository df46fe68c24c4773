"""Aligning per-symbol bars on shared buckets, and spreads between symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wide_by_minute(bars: DataFrame, symbols: Sequence[str], names: Sequence[str],
                   value_cols: Sequence[str] = ("price", "ma")) -> DataFrame:
    """Pivot long bars ``(symbol, minute, price, ma)`` to one row per minute.

    Columns are ``<name>_<value>`` for each symbol, NULL where the symbol has no
    bar.  A single conditional aggregation replaces one self-join per symbol;
    each group holds at most one row per symbol, so groups stay tiny.
    """
    aggs = []
    for s, n in zip(symbols, names):
        hit = F.col("symbol") == s
        aggs.append(F.max(hit.cast("int")).alias(f"_has_{n}"))
        for v in value_cols:
            aggs.append(F.first(F.when(hit, F.col(v)), ignorenulls=True).alias(f"{n}_{v}"))
    wide = (bars.where(F.col("symbol").isin(list(symbols)))
            .groupBy("minute").agg(*aggs))
    return wide


def align_left(wide: DataFrame, base: str) -> DataFrame:
    """Minutes where the base symbol has a bar; others' values NULL where they have none."""
    return wide.where(F.col(f"_has_{base}") == 1)


def complete_rows(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Minutes where every named symbol has a bar (a NaN bar counts as present)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.col(f"_has_{n}") == 1)
    return wide.where(cond)


def zero_fill(wide: DataFrame, names: Sequence[str], value_cols: Sequence[str] = ("price", "ma")) -> DataFrame:
    """Replace the named symbols' missing values by 0, as an unmatched outer join
    without NULL semantics would."""
    for n in names:
        for v in value_cols:
            c = f"{n}_{v}"
            wide = wide.withColumn(c, F.when(F.col(f"_has_{n}") == 1, F.col(c)).otherwise(F.lit(0.0)))
    return wide


def add_spreads(wide: DataFrame, base: str, others: Sequence[str]) -> DataFrame:
    """``<base>_<other>_spread = <base>_price - <other>_price`` for each other symbol."""
    for o in others:
        wide = wide.withColumn(f"{base}_{o}_spread", F.col(f"{base}_price") - F.col(f"{o}_price"))
    return wide


def pair_spreads(bars: DataFrame, base: str, others: Sequence[str]) -> DataFrame:
    """Long-form spreads: one row per minute and other symbol where both have a bar.

    Returns ``minute, other_symbol, base_price, other_price, spread``.  The base
    bar is attached with a window over the minute's few bars instead of a join.
    """
    w = Window.partitionBy("minute")
    b = bars.where(F.col("symbol").isin([base, *others]))
    with_base = b.withColumn("base_price", F.first(F.when(F.col("symbol") == base, F.col("price")),
                                                   ignorenulls=True).over(w)) \
                 .withColumn("_has_base", F.max((F.col("symbol") == base).cast("int")).over(w))
    return (with_base.where((F.col("_has_base") == 1) & F.col("symbol").isin(list(others)))
            .select("minute", F.col("symbol").alias("other_symbol"), "base_price",
                    F.col("price").alias("other_price"),
                    (F.col("base_price") - F.col("price")).alias("spread")))


def spreads_long(bars_ma: DataFrame, base: str, others: Sequence[str]) -> DataFrame:
    """Base-versus-others rows for minutes where the base and every other symbol have a bar.

    ``bars_ma`` holds ``symbol, minute, price, ma``.  Returns ``minute, symbol,
    price, ma, base_price, base_ma, spread``.
    """
    others = list(dict.fromkeys(others))
    w = Window.partitionBy("minute")
    is_base = F.col("symbol") == base
    b = bars_ma.where(F.col("symbol").isin([base, *others]))
    b = (b.withColumn("base_price", F.first(F.when(is_base, F.col("price")), ignorenulls=True).over(w))
          .withColumn("base_ma", F.first(F.when(is_base, F.col("ma")), ignorenulls=True).over(w))
          .withColumn("_has_base", F.max(is_base.cast("int")).over(w))
          .withColumn("_n_others", F.sum(F.col("symbol").isin(others).cast("int")).over(w)))
    return (b.where((F.col("_has_base") == 1) & (F.col("_n_others") == len(others))
                    & F.col("symbol").isin(others))
            .select("minute", "symbol", "price", "ma", "base_price", "base_ma",
                    (F.col("base_price") - F.col("price")).alias("spread")))
