"""Serving tables: dashboards kept current while trades stream into a mart.

Row-based moving averages cannot run on a streaming DataFrame, and one late
trade can change up to a whole frame of averages, so each micro-batch is
stored and the dashboard is recomputed with the batch plan, then published
as a new snapshot.  Readers follow a pointer that is switched only after a
snapshot is complete.

Two forms:

* :func:`serve_bars` (used by the dashboard jobs) keeps only mergeable
  partial bars per symbol and bucket; a refresh merges the lookback's bars and
  reads trades, from the source table, only for a bucket that a non-aligned
  cutoff splits.
* :func:`serve` recomputes any dashboard function from the stored trades of
  the lookback, for dashboards without mergeable bars.

Stores are partitioned by UTC day, then by batch
(``day=YYYY-MM-DD/batch_id=N``).  A refresh lists only the day folders at or
after the lookback's first day, so its cost follows the lookback, not the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.timecols import as_of_instant
from tickbook.sources.storage import publish_snapshot, read_snapshot
from tickbook.streaming.compaction import COMPACTED, read_day
from tickbook.streaming.common import run, write_batch_partitions


def lookback_start(as_of, lookback_hours: float) -> Callable[[], datetime]:
    """First instant a dashboard with this as-of and lookback can read
    (evaluated at each refresh, so ``as_of=None`` follows the clock)."""
    def start() -> datetime:
        now = as_of_instant(as_of) or datetime.now(timezone.utc)
        return now - timedelta(hours=lookback_hours)
    return start


def _day(ts) -> F.Column:
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy-MM-dd")


def append_to_store(batch: DataFrame, store_root: str, batch_id: int) -> None:
    """Add a micro-batch to the store under its trade days (replays overwrite themselves)."""
    write_batch_partitions(batch.withColumn("day", _day(F.col("trade_time"))), store_root, batch_id, ["day"])


def read_store(spark: SparkSession, store_root: str, schema, since: datetime | None = None) -> DataFrame:
    """Trades of the store from the day of ``since`` on (all days without it)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    first = since.astimezone(timezone.utc).strftime("%Y-%m-%d") if since else ""
    days = [(st.getPath().getName()[4:], st.getPath().toString()) for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith("day=")
            and st.getPath().getName()[4:] >= first]
    if not days:
        return spark.createDataFrame([], schema)
    columns = [f.name for f in schema.fields]
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{store_root}/{COMPACTED}")):
        df = spark.read.option("basePath", store_root).parquet(*[p for _, p in days]).select(*columns)
    else:
        parts = [read_day(spark, store_root, d, p, columns) for d, p in days]
        df = parts[0]
        for part in parts[1:]:
            df = df.unionByName(part)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def serve(trades: DataFrame, schema, dashboard: Callable[[DataFrame], DataFrame],
          result_schema, store_root: str, serving_root: str, checkpoint: str,
          trigger: str | None = None, wait: bool = False,
          since: Callable[[], datetime] | None = None) -> StreamingQuery:
    """Append each batch to ``store_root`` and publish ``dashboard(store)`` to ``serving_root``.

    ``since`` returns the first instant the dashboard reads (see
    :func:`lookback_start`); the refresh then reads only the days from it on.
    """
    spark = trades.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        append_to_store(batch, store_root, batch_id)
        refresh(spark, schema, dashboard, store_root, serving_root, f"{batch_id:012d}", since)

    return run(trades.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def refresh(spark: SparkSession, schema, dashboard: Callable[[DataFrame], DataFrame],
            store_root: str, serving_root: str, version: str,
            since: Callable[[], datetime] | None = None) -> str:
    """Recompute and publish the serving table now (also used on demand)."""
    store = read_store(spark, store_root, schema, since() if since else None)
    return publish_snapshot(dashboard(store), serving_root, version)


def read_serving(spark: SparkSession, serving_root: str, result_schema) -> DataFrame:
    return read_snapshot(spark, serving_root, result_schema)


# --- serving from merged partial bars -------------------------------------------
#
# Each batch adds partial bars (counts and price sums per symbol and bucket)
# under the bucket's day; no trade is copied.  A refresh merges the partials
# of the lookback's days, so it reads bars, not trades.  Only the one bucket a
# non-aligned cutoff splits is recomputed, from the source table through a
# time-range filter that reaches its scan.

Boundary = Callable[[datetime, datetime], DataFrame]


def append_partials(partials: DataFrame, root: str, batch_id: int, bucket_col: str) -> None:
    write_batch_partitions(partials.withColumn("day", _day(F.col(bucket_col))), root, batch_id, ["day"])


def _cutoff(as_of, hours: float) -> datetime:
    return lookback_start(as_of, hours)()


def _floor(instant: datetime, seconds: int) -> datetime:
    epoch = int(instant.timestamp() * 1_000_000)
    return datetime.fromtimestamp((epoch - epoch % (seconds * 1_000_000)) / 1_000_000, timezone.utc)


def _partials_since(spark: SparkSession, partials_root: str, schema, bucket_col: str, cutoff: datetime,
                    seconds: int, boundary: Boundary, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Partials of the buckets at or after ``cutoff``.  A bucket that the
    cutoff splits is rebuilt as ``reduce(boundary(cutoff, end_of_bucket))``."""
    start = _floor(cutoff, seconds)
    parts = read_store(spark, partials_root, schema, cutoff)
    if start == cutoff:
        return parts.where(F.col(bucket_col) >= F.lit(start))
    rebuilt = reduce(boundary(cutoff, start + timedelta(seconds=seconds)))
    return parts.where(F.col(bucket_col) > F.lit(start)).unionByName(rebuilt.select(*parts.columns))


def between(trades: DataFrame) -> Boundary:
    """Boundary reader over a trade table: its rows with ``lo <= trade_time < hi``."""
    return lambda lo, hi: trades.where((F.col("trade_time") >= F.lit(lo)) & (F.col("trade_time") < F.lit(hi)))


def minute_bars_from_partials(spark: SparkSession, partials_root: str, boundary: Boundary,
                              as_of=None, lookback_hours: float = 24) -> DataFrame:
    """Minute bars ``symbol, minute, price, trades`` of the lookback, from merged partials."""
    from tickbook.streaming.bars import MINUTE_PARTIALS, minute_partials
    parts = _partials_since(spark, partials_root, MINUTE_PARTIALS, "minute", _cutoff(as_of, lookback_hours),
                            60, boundary, minute_partials)
    merged = parts.groupBy("symbol", "minute").agg(F.sum("trades").cast("bigint").alias("trades"),
                                                    F.sum("price_sum").alias("price_sum"))
    return merged.select("symbol", "minute", (F.col("price_sum") / F.col("trades")).alias("price"), "trades")


def ten_second_bars_from_partials(spark: SparkSession, partials_root: str, boundary: Boundary,
                                  as_of=None, lookback_hours: float = 24,
                                  symbols=("BTCUSDT", "ETHUSDT", "XRPUSDT"),
                                  names=("btc", "eth", "xrp")) -> DataFrame:
    """Ten-second bucket bars ``minute, <name>_price...`` of the lookback, from merged partials."""
    from tickbook.streaming.bars import TEN_SECOND_PARTIALS, ten_second_partials
    parts = _partials_since(spark, partials_root, TEN_SECOND_PARTIALS, "bucket", _cutoff(as_of, lookback_hours),
                            10, boundary, ten_second_partials)
    aggs = []
    for s, n in zip(symbols, names):
        hit = F.col("symbol") == s
        priced = F.sum(F.when(hit, F.col("priced")))
        aggs.append(F.when(priced > 0, F.sum(F.when(hit, F.col("price_sum"))) / priced).alias(f"{n}_price"))
    return parts.groupBy(F.col("bucket").alias("minute")).agg(*aggs)


def recent_counts_from_partials(spark: SparkSession, partials_root: str, boundary: Boundary,
                                as_of=None, hours: float = 1,
                                symbols=("BTCUSDT", "ETHUSDT", "XRPUSDT"),
                                names=("btc", "eth", "xrp")) -> DataFrame:
    """One row of per-symbol trade counts since ``as_of - hours``, from merged partials."""
    from tickbook.streaming.bars import TEN_SECOND_PARTIALS, ten_second_partials
    parts = _partials_since(spark, partials_root, TEN_SECOND_PARTIALS, "bucket", _cutoff(as_of, hours),
                            10, boundary, ten_second_partials)
    return parts.agg(*[F.coalesce(F.sum(F.when(F.col("symbol") == s, F.col("rows"))), F.lit(0))
                       .cast("bigint").alias(f"{n}_count") for s, n in zip(symbols, names)])


def serve_bars(trades: DataFrame, partials: Callable[[DataFrame], DataFrame], bucket_col: str,
               dashboard: Callable[[str], DataFrame], root: str, checkpoint: str,
               trigger: str | None = None, wait: bool = False) -> StreamingQuery:
    """Serve a dashboard from merged partial bars.

    Each batch's partial bars (``partials(batch)``) are appended to
    ``<root>/partials``; then ``dashboard(partials_root)`` is published to
    ``<root>/serving``.
    """
    partials_root, serving_root = f"{root}/partials", f"{root}/serving"

    def write(batch: DataFrame, batch_id: int) -> None:
        append_partials(partials(batch), partials_root, batch_id, bucket_col)
        publish_snapshot(dashboard(partials_root), serving_root, f"{batch_id:012d}")

    return run(trades.writeStream.foreachBatch(write), checkpoint, trigger, wait)


def refresh_bars(dashboard: Callable[[str], DataFrame], root: str) -> str:
    """Recompute and publish a bar-served dashboard now, between batches.

    With ``as_of=None`` this moves the lookback forward to the current time
    even when no trade arrived.
    """
    version = f"ondemand-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    return publish_snapshot(dashboard(f"{root}/partials"), f"{root}/serving", version)
