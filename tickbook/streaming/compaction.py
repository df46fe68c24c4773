"""Compaction of day-partitioned batch stores.

Streams that append one folder per micro-batch under each day
(``day=D/batch_id=N``) leave many small files.  Compacting a day merges its
batch folders (and any earlier compaction) into one file set under
``_compacted/day=D/upto=M-...`` and publishes a pointer to it.  Readers then
take the compacted set plus only the batches after ``M``; late batches that
arrive for the day later are picked up the same way.  Nothing is deleted:
retention of superseded folders is left to operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.sources.storage import current_snapshot, publish_pointer

COMPACTED = "_compacted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def day_batches(spark: SparkSession, root: str, day: str) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` of every batch folder of ``day``."""
    folder = f"{root}/day={day}"
    fs = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder)):
        return []
    out = []
    for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            out.append((int(name.split("=", 1)[1]), st.getPath().toString()))
    return sorted(out)


def compaction_of(spark: SparkSession, root: str, day: str) -> tuple[str, int] | None:
    """The current compacted folder of ``day`` and the last batch it covers."""
    target = current_snapshot(spark, f"{root}/{COMPACTED}/day={day}")
    if target is None:
        return None
    return target, int(target.rsplit("/upto=", 1)[1].split("-", 1)[0])


def read_day(spark: SparkSession, root: str, day: str, day_path: str, columns: list[str]) -> DataFrame | None:
    """One day of the store: its compacted set plus later batches, or all its batches."""
    state = compaction_of(spark, root, day)
    if state is None:
        return spark.read.option("basePath", root).parquet(day_path).select(*columns)
    target, upto = state
    later = [p for i, p in day_batches(spark, root, day) if i > upto]
    out = spark.read.parquet(target).select(*columns)
    if later:
        out = out.unionByName(spark.read.option("basePath", root).parquet(*later).select(*columns))
    return out


def compact_day(spark: SparkSession, root: str, day: str, columns: list[str],
                merge: Callable[[DataFrame], DataFrame] | None = None) -> str | None:
    """Merge a day's batches into one compacted file set and publish it.

    ``merge`` folds rows together (for partial bars: sums per symbol and
    bucket); without it rows are only rewritten into fewer files.  Returns the
    compacted folder, or None when the day has nothing to compact.
    """
    state = compaction_of(spark, root, day)
    upto_before = state[1] if state else -1
    new = [(i, p) for i, p in day_batches(spark, root, day) if i > upto_before]
    if not new:
        return state[0] if state else None
    upto = max(i for i, _ in new)
    df = spark.read.option("basePath", root).parquet(*[p for _, p in new]).select(*columns)
    if state:
        df = df.unionByName(spark.read.parquet(state[0]).select(*columns))
    merged = merge(df) if merge else df
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    target = f"{root}/{COMPACTED}/day={day}/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
    # Rebalanced parts get their size from the data; small days are one file.
    merged.select(*columns).hint("rebalance").write \
        .mode("errorifexists").parquet(target)
    publish_pointer(spark, f"{root}/{COMPACTED}/day={day}", target)
    return target


def day_files(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """``day, files``: the files that a reader of each day opens now."""
    fs, jvm = _fs(spark, root), spark.sparkContext._jvm
    days = [st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root))
            if st.getPath().getName().startswith("day=")]
    rows = []
    for path in days:
        day = path.getName()[4:]
        rows.append((day, len(read_day(spark, root, day, path.toString(), columns).inputFiles())))
    return spark.createDataFrame(rows, "day string, files long")


def compact_store(spark: SparkSession, root: str, columns: list[str],
                  merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge every day that has new batches; ``day, files_before, files_after``.

    Meant to run on a schedule beside the stream that fills the store.  A
    stopped run is simply repeated: days already merged have nothing new.
    """
    before = day_files(spark, root, columns)
    for day in sorted(r["day"] for r in before.where("files > 1").collect()):
        compact_day(spark, root, day, columns, merge)
    after = day_files(spark, root, columns)
    return before.withColumnRenamed("files", "files_before").join(after.withColumnRenamed("files", "files_after"), "day")


def sum_by(keys: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that sums ``measures`` per ``keys`` (partial bars stay mergeable)."""
    return lambda df: df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
