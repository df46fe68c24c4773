"""Row identities and row filters that need no unique document id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textops import small_batches
from tickbook.session import shared_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """The documents with a column that tells every row apart, and its name.

    Keys order by id first.  Tables read from Parquet are keyed by file and
    position, which never change; other frames are numbered and checkpointed.
    """
    name = free_name(docs, "row_key")
    try:
        place = F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("at"))
        return docs.withColumn(name, place), name
    except AnalysisException:
        shared_dir(docs.sparkSession)
        numbered = F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("at"))
        return docs.withColumn(name, numbered).checkpoint(), name


def keep_rows(docs: DataFrame, text_col: str, keep: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """The rows, with all their columns, for whose texts a test holds.

    ``keep`` is called once in each task and returns the test of a batch of texts, which
    may hold nulls.  Repeated rows are tested alike; an empty table stays empty.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = keep()
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array(test(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
