"""Moving averages over a fixed number of preceding rows, computed in parallel.

A ``ROWS BETWEEN n-1 PRECEDING AND CURRENT ROW`` window needs every row of its
partition in one task, so a window over a whole series (or over one hot
symbol) would run single-threaded at scale.  This operator gives the same
result while keeping every task bounded:

1. rows get a dense position within their series: row counts per (series,
   day block) are summed into block offsets (a tiny aggregate), and a row's
   position is its block offset plus its rank inside the block;
2. positions are cut into chunks of ``chunk_rows``; the last ``n-1`` rows of a
   chunk are also copied into the next chunk, so each chunk holds every row
   its own frames reach back to;
3. the ordinary window then runs per (series, chunk), and the copies are
   dropped.

Each task holds at most one block or one chunk (plus ``n-1`` copied rows),
regardless of how long the series is.  The input (bars, not trades) is used
twice; both uses share the shuffle that made it, so the source is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def rolling_mean(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str],
                 rows: int, out_cols: Sequence[str] | None = None,
                 chunk_rows: int = 8192, block_seconds: int = _DAY_SECONDS) -> DataFrame:
    """Add the mean of each value over the current and ``rows - 1`` preceding rows.

    ``order_col`` must be a TIMESTAMP that is unique within ``keys``.  Pass only columns that
    the result needs: then the rows are computed once.  NULL
    values are skipped (the mean is NULL when the whole frame is NULL); a NaN
    in the frame makes the mean NaN.  Output columns default to ``<value>_ma``.
    """
    out_cols = list(out_cols) if out_cols else [f"{c}_ma" for c in value_cols]
    return over_last_rows(df, keys, order_col, rows, lambda frame: [
        F.avg(c).over(frame).alias(o) for c, o in zip(value_cols, out_cols)], chunk_rows, block_seconds)


def over_last_rows(df: DataFrame, keys: Sequence[str], order_col: str, rows: int,
                   measures: Callable[[WindowSpec], list[Column]],
                   chunk_rows: int = 8192, block_seconds: int = _DAY_SECONDS) -> DataFrame:
    """Add ``measures`` taken over the current and ``rows - 1`` preceding rows (see :func:`rolling_mean`)."""
    if rows < 1:
        raise ValueError("rows must be at least 1")
    keys = list(keys)
    chunk_rows = max(chunk_rows, rows)
    blk = F.floor(F.unix_seconds(F.col(order_col)) / block_seconds)
    tagged = df.withColumn("_blk", blk)

    # The count looks at all columns (the condition always holds) and the join compares
    # null-safely.  So no column is pruned and no filter is added on one side only: both
    # sides start with the same shuffle, which is then computed once.
    every_row = F.xxhash64(*df.columns) >= F.lit(-2 ** 63)
    block_counts = tagged.groupBy(*keys, "_blk").agg(F.count_if(every_row).alias("_n"))
    offsets = block_counts.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_blk")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_start", *[F.col(c).alias(f"_of{c}") for c in [*keys, "_blk"]])

    pos = (tagged.join(offsets, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in [*keys, "_blk"]]))
           .withColumn("_pos", F.col("_start") - 1
                       + F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)))
           .drop("_start", "_blk", *[f"_of{c}" for c in [*keys, "_blk"]]))

    chunk = F.floor(F.col("_pos") / chunk_rows)
    tail = F.pmod(F.col("_pos"), F.lit(chunk_rows)) >= chunk_rows - (rows - 1)
    copies = F.when(tail & F.lit(rows > 1), F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    spread = (pos.withColumn("_chunk", F.explode(copies))
              .withColumn("_own", F.col("_chunk") == chunk))

    frame = Window.partitionBy(*keys, "_chunk").orderBy("_pos").rowsBetween(-(rows - 1), 0)
    out = spread.select("*", *measures(frame))
    return out.where("_own").drop("_chunk", "_own", "_pos")


def changed_means(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str], rows: int,
                  changed: str, out_cols: Sequence[str] | None = None, block_seconds: int = _DAY_SECONDS) -> DataFrame:
    """The rows of :func:`rolling_mean` whose frame holds a row with the boolean ``changed`` set, and no others.

    With them, stored averages are brought up to date after late values: one changed row
    gives at most ``rows`` averages.  Row counts per series and time block show which blocks lie
    within a frame of a change; only the rows of these blocks are shuffled and averaged.
    """
    out_cols = list(out_cols) if out_cols else [f"{c}_ma" for c in value_cols]
    keys, reach = list(keys), rows - 1
    tagged = df.withColumn("_blk", F.floor(F.unix_seconds(F.col(order_col)) / block_seconds))
    series = Window.partitionBy(*keys).orderBy("_blk")
    blocks = (tagged.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"), F.bool_or(changed).alias("_hit"))
              .withColumn("_end", F.sum("_n").over(series)).withColumn("_start", F.col("_end") - F.col("_n")))
    hit_before = F.max(F.when(F.col("_hit"), F.col("_end"))).over(series)
    hit_after = F.min(F.when(F.col("_hit"), F.col("_start"))).over(series.rowsBetween(0, Window.unboundedFollowing))
    near = (blocks.select("*", hit_before.alias("_before"), hit_after.alias("_after"))
            .where((F.col("_start") < F.col("_before") + reach) | (F.col("_end") > F.col("_after") - reach))
            .select(*[F.col(c).alias(f"_of{c}") for c in [*keys, "_blk"]]))
    same_block = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in [*keys, "_blk"]])
    found = over_last_rows(tagged.join(near, same_block, "left_semi").drop("_blk"), keys, order_col, rows, lambda frame: [
        *[F.avg(c).over(frame).alias(o) for c, o in zip(value_cols, out_cols)],
        F.bool_or(changed).over(frame).alias("_touched")])
    return found.where("_touched").drop("_touched")
