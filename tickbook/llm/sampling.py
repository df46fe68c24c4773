"""A bounded sample of labelled documents, for classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def hashed_below(rate: Column, *cols: str) -> Column:
    """True for about ``rate`` of all rows, chosen by a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(_BUCKETS)) < rate * _BUCKETS


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, id_col: str,
                    text_col: str, size: int) -> DataFrame:
    """About ``size`` documents (at most all) with a non-null 0/1 ``label``, as
    ``text`` and ``label``; ``learn`` is a condition on the id.

    Only the chosen labels are sent to the documents, so the broadcast is bounded by ``size``.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & learn).select(
        F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label"))
    rate = min(1.0, size / max(1, usable.count()))
    chosen = usable.where(hashed_below(F.lit(rate), "_id"))
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "_id").select("text", F.col("_label").alias("label"))
