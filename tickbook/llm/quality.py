"""Quality classifier: histogram gradient-boosted trees over document statistics.

Training bins every statistic once and finds splits from histograms of
gradients.  All trees are complete and of one depth, kept as arrays (statistic,
threshold, leaf value), so a whole batch walks down all trees in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickbook.llm.rows import keep_rows
from tickbook.llm.sampling import labelled_sample
from tickbook.llm.statistics import NAMES, document_statistics
from tickbook.llm.textops import small_batches


class Trees(NamedTuple):
    base: float
    feature: np.ndarray    # a row for each tree, inner nodes in heap order
    threshold: np.ndarray  # a value above it goes right
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        trees, inner = self.feature.shape
        every = np.arange(trees)
        node = np.zeros((len(rows), trees), dtype=np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            value = np.take_along_axis(rows, self.feature[every, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[every, node])
        margin = self.base + self.leaf[every, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def _best_splits(gradient: np.ndarray, weight: np.ndarray, penalty: float, least: float) -> tuple:
    """Per node, the statistic and bin after which to split, from histograms
    ``[node, statistic, bin]``; bin -1 where no split gains."""
    g, h = gradient.cumsum(axis=2), weight.cumsum(axis=2)
    all_g, all_h = g[:, :, -1:], h[:, :, -1:]
    gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
    gain[(h < least) | (all_h - h < least)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    feature, cut = np.divmod(best, gain.shape[2])
    return feature, np.where(flat[np.arange(len(flat)), best] > 1e-6, cut, -1)


def train_trees(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
                rate: float = 0.15, penalty: float = 1.0, least: float = 2.0) -> Trees:
    """Boost ``trees`` trees on 0/1 labels.  With no rows, or one class, every score is the same."""
    mean = (label.sum() + 0.5) / (len(label) + 1)
    base, inner, width = float(np.log(mean / (1 - mean))), 2 ** depth - 1, rows.shape[1]
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not 0 < label.sum() < len(label):
        return Trees(base, feature, threshold, leaf)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)])
    cell = binned + np.arange(width) * bins
    margin = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = label - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)  # within its level
        for level in range(depth):
            at = (node[:, None] * (width * bins) + cell).ravel()
            shape = (2 ** level, width, bins)
            sums = [np.bincount(at, np.repeat(v, width), minlength=np.prod(shape)).reshape(shape)
                    for v in (gradient, weight)]
            column, cut = _best_splits(*sums, penalty, least)
            heap = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            feature[tree, heap] = column
            threshold[tree, heap] = np.where(cut < 0, np.inf, edges[np.clip(cut, 0, bins - 2), column])
            right = rows[np.arange(len(rows)), column[node]] > threshold[tree, heap][node]
            node = 2 * node + right
        g, h = (np.bincount(node, v, minlength=inner + 1) for v in (gradient, weight))
        leaf[tree] = rate * g / (h + penalty)
        margin += leaf[tree][node]
    return Trees(base, feature, threshold, leaf)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample_size: int = 16_000) -> Trees:
    """Train on the statistics of about ``sample_size`` labelled documents whose ids meet ``learn``."""
    sample = labelled_sample(docs, labels, label, learn, id_col, text_col, sample_size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values = document_statistics(batch.column(0))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(NAMES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], names=["values", "label"])

    table = sample.mapInArrow(measure, "values array<double>, label double").toArrow().combine_chunks()
    flat = [chunk.flatten().to_numpy() for chunk in table.column("values").chunks]
    rows = np.concatenate(flat or [np.zeros(0)]).reshape(-1, len(NAMES))
    return train_trees(rows, table.column("label").to_numpy())


def score_quality(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id and ``score``, the probability of good quality.

    A null or empty text is scored by its statistics, all zero.  Repeated rows
    give repeated results, an empty table none; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            score = model.score(document_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double")


def without_poor_texts(docs: DataFrame, model: Trees, least: float, text_col: str = "text") -> DataFrame:
    """The documents, with all columns, whose score is at least ``least``."""
    return keep_rows(docs, text_col, lambda: lambda texts: model.score(document_statistics(texts)) >= least)
