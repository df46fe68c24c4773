"""The text-preparation jobs: each reads a folder of tables and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm.decontaminate import find_leaks
from tickbook.llm.language import fit_languages, identify_languages
from tickbook.llm.license_scan import scan_licenses
from tickbook.llm.line_rules import judge_documents
from tickbook.llm.ngram_join import similar_documents
from tickbook.llm.packing import pack
from tickbook.llm.pii import find_personal_data
from tickbook.llm.quality import fit_quality, score_quality
from tickbook.llm.radix_dedup import exact_groups
from tickbook.llm.toxicity import fit_toxicity, score_toxicity

#: Documents that score less are taken for poor; doubtful ones stay.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int) -> Column:
    """A part of the documents for each remainder of their id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = score_quality(docs, fit_quality(docs, labels, _fold(5) != 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, _fold(5) != 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_languages(docs, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detections of every document.

    ``score`` is the confidence of the surest detection, 0 without any.
    """
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    base = F.transform("phrases", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("detections", lambda x: x["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda x: x["confidence"])), F.lit(0.0)).alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens,
    with a checksum of its token ids."""
    pieces = pack(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document stays of those with its text."""
    return exact_groups(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a test item, with the item and the edits between them."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the spans of
    certain form, and all spans as ``kind:start:end``."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda x: x["certain"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have enough text of their own, with the counts behind it; sources are the hosts."""
    return judge_documents(_table(spark, tables_dir, "documents"))
