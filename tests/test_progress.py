"""Progress that streams record, and the size of their batches; all messages are made up for the test."""

import os

from test_golden import ts
from tickbook.operators.offsets import consumer_lag
from tickbook.plans.stream_jobs import topic_stream_lag
from tickbook.schemas import MART_TRADES
from tickbook.session import run_dir
from tickbook.sources.tables import stream_table


def test_streams_read_the_whole_topic(spark, data_dir):
    rows = topic_stream_lag(spark, f"{data_dir}/sf0.001").collect()
    assert {r.group_name for r in rows} == {"archive-lake", "mart-loader"}
    assert all(r.lag == 0 and r.resume_offset == r.end_offset > 0 for r in rows)


def test_batches_are_bounded_by_bytes(spark):
    root = run_dir(spark, "test-batch-bytes")
    folder = f"{root}/mart_trades.parquet"
    trades = [("BTCUSDT", i * 1.37, 1.0, ts("2024-01-01 00:00:00")) for i in range(600)]
    spark.createDataFrame(trades, MART_TRADES).repartition(6).write.parquet(folder)
    largest = max(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith("part-"))
    sizes = []

    def batches(limit):
        sizes.clear()
        source = stream_table(spark, root, "mart_trades", limit)
        query = source.writeStream.foreachBatch(lambda batch, i: sizes.append(batch.count())).trigger(availableNow=True) \
            .option("checkpointLocation", f"{root}/checkpoint-{limit}").start()
        query.awaitTermination()
        return len(sizes), sum(sizes)

    assert batches(2 * largest) == (3, 600)
    assert batches(1) == (6, 600)
    assert batches(1 << 30) == (1, 600)
