"""Reading the stored tables with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet``: one Parquet file or a folder
of them (a Spark-written table).  Explicit schemas skip inference and keep
column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbook.schemas import TABLES
from tickbook.session import path_is_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table by name."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


#: Stored bytes of one streaming batch: about a thousand scan tasks of 128 MB.
BATCH_BYTES = 128 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Streaming read of a stored table: every file present, then new files.

    A batch takes files up to ``max_bytes_per_trigger`` in total, and at least one, so the
    first read of a large table is many batches of like size, however its files are cut.

    A table stored as a single file is addressed through a glob, which the
    file source accepts where it refuses a plain file path.
    """
    path = table_path(tables_dir, name)
    if not path_is_dir(spark, path):
        path = path + "*"
    return (spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
            .parquet(path))
