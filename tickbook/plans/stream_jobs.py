"""Streaming jobs replayed over stored tables.

Each job reads a stored table as a stream (every file present, then new
ones), runs the streaming job until everything available is processed, and
returns what its sink holds.  Checkpoints and outputs go to a fresh folder
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickbook.functions.timecols import utc_date
from tickbook.operators import ingest
from tickbook.operators.offsets import consumer_lag
from tickbook.plans import dashboards as dash
from tickbook.plans.jobs import REPLAY_AS_OF
from tickbook.schemas import EXACT_TRADES, MINUTE_DASHBOARD, REJECTS, TEN_SECOND_DASHBOARD
from tickbook.session import run_dir
from tickbook.sources.lake import ensure_lake_table
from tickbook.sources.loads import ensure_table
from tickbook.sources.storage import ensure_trade_tables
from tickbook.sources.tables import read_table, stream_table
from tickbook.streaming import bars as bar_streams
from tickbook.streaming import frames as frame_streams
from tickbook.streaming import averages, serving, topic
from tickbook.streaming.common import AVAILABLE_NOW
from tickbook.streaming.compaction import compact_store, sum_by
from tickbook.streaming.progress import GroupProgress, ensure_commits_table


def new_stores(spark: SparkSession, root: str) -> tuple[str, str, str]:
    """Tables under ``root`` for the double-price mart, the exact mart and the lake, empty."""
    database = "trades_" + root.rsplit("-", 1)[-1]
    ensure_trade_tables(spark, database, root)
    ensure_lake_table(spark, f"`{database}`.`lake_trades`", f"{root}/lake_trades")
    return tuple(f"`{database}`.`{name}`" for name in ("mart_trades", "exact_trades", "lake_trades"))


def archive_topic_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "archive")
    _, _, lake = new_stores(spark, root)
    topic.archive_to_lake(stream_table(spark, tables_dir, "trade_messages"), lake, f"{root}/checkpoint", AVAILABLE_NOW, wait=True)
    return spark.table(lake)


def load_topic_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "mart-loader")
    mart, _, _ = new_stores(spark, root)
    topic.load_to_mart(stream_table(spark, tables_dir, "trade_messages"), mart, f"{root}/checkpoint", AVAILABLE_NOW, wait=True)
    return spark.table(mart)


def _trades_by_symbol(**sinks: DataFrame) -> DataFrame:
    rows = [df.select(F.lit(sink).alias("sink"), "symbol") for sink, df in sinks.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("sink", "symbol").agg(F.count(F.lit(1)).alias("trades"))


def fan_out_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake and mart fed from one topic by two independent streams; rows per sink and symbol."""
    root = run_dir(spark, "fan-out")
    mart, _, lake = new_stores(spark, root)
    queries = [feed(stream_table(spark, tables_dir, "trade_messages"), table, f"{root}/checkpoints/{name}", AVAILABLE_NOW)
               for name, feed, table in (("lake", topic.archive_to_lake, lake), ("mart", topic.load_to_mart, mart))]
    for query in queries:
        query.awaitTermination()
    return _trades_by_symbol(lake=spark.table(lake), mart=spark.table(mart))


def topic_stream_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the lake and the mart stream are behind the topic, by the offsets that they recorded themselves.

    Both run until nothing is left, so a lag above 0 means messages that a stream never read.
    """
    root = run_dir(spark, "stream-lag")
    mart, _, lake = new_stores(spark, root)
    commits = lake.replace("lake_trades", "offset_commits")
    ensure_commits_table(spark, commits, f"{root}/offset_commits")
    queries = [feed(stream_table(spark, tables_dir, "trade_messages"), table, f"{root}/checkpoints/{group}", AVAILABLE_NOW,
                    progress=GroupProgress(commits, group))
               for group, feed, table in (("archive-lake", topic.archive_to_lake, lake), ("mart-loader", topic.load_to_mart, mart))]
    for query in queries:
        query.awaitTermination()
    return consumer_lag(read_table(spark, tables_dir, "trade_messages"), spark.table(commits))


def _after_first_trigger(query: StreamingQuery) -> None:
    """Stop a query on a processing-time trigger once the first trigger has run, whatever that takes."""
    while not (query.recentProgress and not query.status["isTriggerActive"]):
        if query.awaitTermination(0.2):  # raises what ended the query
            return
    query.stop()


def timed_lake_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake writer on its 60 s cadence beside the direct mart's writer on its 1 s cadence.

    Both run on their own triggers first.  Then each is resumed from its
    checkpoint until nothing is left, so the result never covers a part of the
    input.  It lists the trades that each sink holds per symbol.
    """
    root = run_dir(spark, "timed-flush")
    _, exact, archive = new_stores(spark, root)

    def lake(trigger: str, wait: bool = False) -> StreamingQuery:
        return topic.archive_to_lake(stream_table(spark, tables_dir, "trade_messages"), archive,
                                     f"{root}/checkpoints/lake", trigger, wait)

    def mart(trigger: str, wait: bool = False) -> StreamingQuery:
        return frame_streams.ingest_to_exact_mart(
            stream_table(spark, tables_dir, "raw_frames"), read_table(spark, tables_dir, "feed_subscriptions"),
            exact, f"{root}/reports", f"{root}/checkpoints/mart", trigger, wait)

    for query in [lake(topic.LAKE_FLUSH), mart(frame_streams.MART_FLUSH)]:
        _after_first_trigger(query)
    lake(AVAILABLE_NOW, wait=True)
    mart(AVAILABLE_NOW, wait=True)
    return _trades_by_symbol(lake=spark.table(archive), exact_mart=spark.table(exact))


def bounded_mart_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both marts with their per-write caps and report rows per written file.

    The direct mart (from frames) caps files at 100 rows, the topic mart (from
    messages) at 1,000.  Result: one row per sink with files, largest file and
    total rows.
    """
    root = run_dir(spark, "bounded")
    mart, exact, _ = new_stores(spark, root)
    frame_streams.ingest_to_exact_mart(
        stream_table(spark, tables_dir, "raw_frames"), read_table(spark, tables_dir, "feed_subscriptions"), exact,
        f"{root}/reports", f"{root}/checkpoints/direct", AVAILABLE_NOW, wait=True,
        max_records_per_file=frame_streams.DIRECT_BATCH_ROWS)
    topic.load_to_mart(stream_table(spark, tables_dir, "trade_messages"), mart, f"{root}/checkpoints/topic",
                       AVAILABLE_NOW, wait=True, max_records_per_file=1000)
    files = [spark.table(table).select(F.lit(sink).alias("sink"), F.col("_metadata.file_path").alias("file"))
             for sink, table in (("direct", exact), ("topic", mart))]
    per_file = files[0].unionByName(files[1]).groupBy("sink", "file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("sink").agg(F.count(F.lit(1)).alias("files"),
                                        F.max("rows").alias("largest_file_rows"),
                                        F.sum("rows").cast("bigint").alias("rows"))


def ingest_frames_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "ingest-topic")
    frame_streams.ingest_to_topic(stream_table(spark, tables_dir, "raw_frames"),
                                  read_table(spark, tables_dir, "feed_subscriptions"),
                                  f"{root}/out", f"{root}/checkpoint", trigger=AVAILABLE_NOW, wait=True)
    return frame_streams.read_accepted(spark, f"{root}/out")


def ingest_frames_to_exact_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an exact mart that also keeps each trade's frame, so that trades can be traced to it."""
    root = run_dir(spark, "ingest-direct")
    database = "traced_" + root.rsplit("-", 1)[-1]
    mart = f"`{database}`.`exact_trades`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    ensure_table(spark, mart, StructType([StructField("frame_id", LongType()), *EXACT_TRADES.fields]),
                 f"{root}/exact_trades", ("yyyymm",))
    frame_streams.ingest_to_exact_mart(
        stream_table(spark, tables_dir, "raw_frames"), read_table(spark, tables_dir, "feed_subscriptions"), mart,
        f"{root}/reports", f"{root}/checkpoint", AVAILABLE_NOW, wait=True)
    return spark.table(mart)


def ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed frame outcomes counted per streaming batch, reported as running totals."""
    root = run_dir(spark, "counters")
    frame_streams.count_outcomes(stream_table(spark, tables_dir, "raw_frames"),
                                 read_table(spark, tables_dir, "feed_subscriptions"),
                                 f"{root}/out", f"{root}/checkpoint", trigger=AVAILABLE_NOW, wait=True)
    return frame_streams.running_totals(spark, f"{root}/out")


def quarantine_rejected_frames(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Append every rejected frame, all feeds, to the rejects table at ``table_path`` and read it back."""
    path = table_path or f"{run_dir(spark, 'rejects')}/rejects"
    c = ingest.classify(read_table(spark, tables_dir, "raw_frames"),
                        read_table(spark, tables_dir, "feed_subscriptions"), trim="all")
    ingest.rejects(c).write.mode("append").parquet(path)
    return spark.read.schema(REJECTS).parquet(path)


def serve_minute_dashboard(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF,
                           lookback_hours: float = 24) -> DataFrame:
    """Serve the one-minute dashboard from partial minute bars kept by the stream."""
    root = run_dir(spark, "serve-minute")
    boundary = serving.between(read_table(spark, tables_dir, "mart_trades"))

    def dashboard(partials_root):
        bars = serving.minute_bars_from_partials(spark, partials_root, boundary, as_of, lookback_hours)
        return dash.minute_dashboard_from_bars(bars, lookback_hours)

    serving.serve_bars(stream_table(spark, tables_dir, "mart_trades"), bar_streams.minute_partials, "minute",
                       dashboard, root, f"{root}/checkpoint", trigger=AVAILABLE_NOW, wait=True)
    return serving.read_serving(spark, f"{root}/serving", MINUTE_DASHBOARD)


def serve_ten_second_dashboard(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Serve the ten-second dashboard from partial bucket bars kept by the stream."""
    root = run_dir(spark, "serve-ten-second")
    boundary = serving.between(read_table(spark, tables_dir, "exact_trades"))

    def dashboard(partials_root):
        bars = serving.ten_second_bars_from_partials(spark, partials_root, boundary, as_of, 24)
        counts = serving.recent_counts_from_partials(spark, partials_root, boundary, as_of, 1)
        return dash.ten_second_dashboard_from_bars(bars, counts, 24)

    serving.serve_bars(stream_table(spark, tables_dir, "exact_trades"), bar_streams.ten_second_partials,
                       "bucket", dashboard, root, f"{root}/checkpoint", trigger=AVAILABLE_NOW, wait=True)
    return serving.read_serving(spark, f"{root}/serving", TEN_SECOND_DASHBOARD)


def streaming_moving_avg(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, lookback_hours: float = 24) -> DataFrame:
    """Each symbol's 60-bar moving average, kept by a stream that recomputes only what new trades change.

    The lookback should start at a full minute.
    """
    root = run_dir(spark, "moving-averages")
    since = serving.lookback_start(as_of, lookback_hours)
    averages.keep_averages(stream_table(spark, tables_dir, "mart_trades"), root, f"{root}/checkpoint", since,
                           trigger=AVAILABLE_NOW, wait=True)
    return averages.current_averages(spark, root, since())


def streaming_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "minute-bars")
    bar_streams.stream_partials(stream_table(spark, tables_dir, "mart_trades"),
                                bar_streams.minute_partials, f"{root}/partials", f"{root}/checkpoint",
                                trigger=AVAILABLE_NOW, wait=True)
    return bar_streams.merged_minute_bars(spark, f"{root}/partials")


def streaming_ten_second_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "ten-second-bars")
    bar_streams.stream_partials(stream_table(spark, tables_dir, "exact_trades"),
                                bar_streams.ten_second_partials, f"{root}/partials", f"{root}/checkpoint",
                                trigger=AVAILABLE_NOW, wait=True)
    return bar_streams.merged_ten_second_bars(spark, f"{root}/partials")


#: Stores of partial bars: source table, how a batch is reduced, schema, bucket column, and the count of its trades.
BAR_STORES = {
    "minute": ("mart_trades", bar_streams.minute_partials, bar_streams.MINUTE_PARTIALS, "minute", "trades"),
    "ten_second": ("exact_trades", bar_streams.ten_second_partials, bar_streams.TEN_SECOND_PARTIALS, "bucket", "rows"),
}


def compact_bars(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Merge a store's partial bars by day and report files, bars and trades."""
    _, _, schema, bucket, count = BAR_STORES[store]
    names = [f.name for f in schema.fields]
    files = compact_store(spark, root, names, sum_by(["symbol", bucket], names[2:]))
    bars = (bar_streams.read_store(spark, root, schema).groupBy("symbol", bucket).agg(F.sum(count).alias("n"))
            .groupBy(utc_date(F.col(bucket)).alias("day")).agg(F.count(F.lit(1)).alias("bars"), F.sum("n").alias("trades")))
    return files.withColumn("day", F.col("day").cast("date")).join(bars, "day").select(
        F.lit(store).alias("store"), "day", "files_before", "files_after", "bars", "trades")
