"""Clean a corpus of documents and pack it for training, stage by stage.

Each stage takes the documents that its predecessor kept, is written as
Parquet and read again for the next one.  All but the last keep the columns of
the documents; the last gives the packed pieces with their token ids.

A null text counts as empty in every stage, and an empty table gives an empty
one.  Repeated rows are judged alike by the filters; of equal texts, one row stays.  Other
columns may be null and have any name; they pass through unchanged until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import jobs
from tickbook.llm.decontaminate import without_leaks
from tickbook.llm.ngram_join import one_of_similar
from tickbook.llm.packing import pack
from tickbook.llm.quality import fit_quality, without_poor_texts
from tickbook.llm.radix_dedup import drop_exact_copies
from tickbook.session import run_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of good quality."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_poor_texts(docs, fit_quality(docs, labels, F.lit(True)), jobs.LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences."""
    return pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", drop_poor_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
