"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tickbook",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions.  The session zone is UTC so that
    any rendering of instants is the UTC wall clock; the jobs themselves compute
    time buckets from epoch values and do not depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Session key remembering a fallback shared folder chosen by :func:`shared_dir`.
FALLBACK_DIR_KEY = "spark.tickbook.sharedDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (a static setting of the
    cluster).  A session on one machine (a laptop or a test) may name none: a
    private folder is then created, registered as the checkpoint folder, and
    remembered, so that later calls reuse it.  On a cluster that would lose
    data, so it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(FALLBACK_DIR_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tickbook-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set(FALLBACK_DIR_KEY, path)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as their query has ended (from Spark 4.1).

    Otherwise they stay until the driver collects its garbage, so a job of many short queries piles them up.
    It holds for DataFrames made within; don't hand these out, since running one twice would compute its shuffles again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
