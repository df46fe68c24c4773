"""Toxicity score by a factorization machine over hashed terms.

A document's terms are its distinct lower-cased words, hashed.  Besides a
weight, every term has a short factor vector; the dot product of two terms'
vectors scores their meeting in one document, such as an insult with the name of a
group, which a sum of weights can't tell from either alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickbook.llm.sampling import labelled_sample
from tickbook.llm.textops import small_batches, words

#: Letters, digits and all characters beyond ASCII make up terms.
_TERM = np.array([c >= 128 or 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 for c in range(256)])
_COARSE = 20
#: A term is let in when its documents' labels are so many standard errors from their scores.
_CLEAR = 4
_ROUNDS = 12


class FactorizationMachine(NamedTuple):
    terms: np.ndarray    # sorted 32-bit hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row for each term

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for a 0/1 matrix of documents by terms."""
        return _sigmoid(_margin(present, self.bias, self.weights, self.factors))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(present: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    pairs = ((present @ factors) ** 2 - present @ factors ** 2).sum(axis=1) / 2
    return bias + present @ weights + pairs


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts and the text number of each."""
    hashes, bounds = words(texts, _TERM)
    return (hashes >> np.uint64(32)).astype(np.uint32), np.repeat(np.arange(len(texts)), np.diff(bounds))


def _unexplained(of_term: np.ndarray, of_doc: np.ndarray, terms: int, label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """For every term how far the labels of its documents stand apart from their scores, in standard errors."""
    apart = np.bincount(of_term, (label - score)[of_doc], terms)
    return np.abs(apart) / np.sqrt(np.bincount(of_term, (score * (1 - score))[of_doc], terms) + 1e-9)


def _train(of_doc: np.ndarray, found: np.ndarray, label: np.ndarray, min_docs: int, rank: int, steps: int,
           penalty: float) -> FactorizationMachine:
    """Let in all terms that explain what the machine so far doesn't, until there are no more.

    A group's name that is harmless alone explains nothing at first; once insults are known, it tells
    which of their documents are toxic."""
    terms, of_term, count = np.unique(found, return_inverse=True, return_counts=True)
    chosen, score = np.zeros(len(terms), bool), np.full(len(label), label.mean())
    model = _constant(label, rank)
    for _ in range(_ROUNDS):
        apart = np.where((count >= min_docs) & ~chosen, _unexplained(of_term, of_doc, len(terms), label, score), 0)
        new = apart > max(_CLEAR, apart.max() / 2)  # the others may owe their difference to these
        if not new.any():
            break
        chosen |= new
        present = np.zeros((len(label), chosen.sum()), bool)
        known = chosen[of_term]
        present[of_doc[known], (np.cumsum(chosen) - 1)[of_term[known]]] = True
        model = FactorizationMachine(terms[chosen], *_fit(present, label, rank, steps, penalty))
        score = np.concatenate([model.score(part.astype(float)) for part in np.array_split(present, 1 + len(label) // 4096)])
    return model


def _constant(label: np.ndarray, rank: int) -> FactorizationMachine:
    rate = float(label.mean()) if len(label) else 0.5
    return FactorizationMachine(np.zeros(0, np.uint32), float(np.log((rate + 1e-3) / (1 - rate + 1e-3))), np.zeros(0), np.zeros((0, rank)))


def _fit(present: np.ndarray, label: np.ndarray, rank: int, steps: int, penalty: float) -> tuple:
    """Full-batch Adam on the logistic loss with an L2 penalty.

    Most documents have few or none of the terms, so equal rows are merged first."""
    width, total = present.shape[1], len(label)
    packed, at = np.unique(np.packbits(present, axis=1), axis=0, return_inverse=True)
    size, ones = (np.bincount(at.ravel(), w, minlength=len(packed)) for w in (np.ones(total), label))
    present = np.unpackbits(packed, axis=1, count=width).astype(float)
    start = np.random.default_rng(7).normal(0, 0.05, (width, rank))
    values = np.concatenate([[np.log((label.mean() + 1e-3) / (1 - label.mean() + 1e-3))], np.zeros(width), start.ravel()])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, factors = values[1:width + 1], values[width + 1:].reshape(width, rank)
        slope = (size * _sigmoid(_margin(present, values[0], weights, factors)) - ones) / total
        each = present.T @ slope
        by_factor = present.T @ (slope[:, None] * (present @ factors)) - each[:, None] * factors
        gradient = np.concatenate([[slope.sum()], each, by_factor.ravel()])
        gradient[1:] += penalty * values[1:]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return float(values[0]), values[1:width + 1], values[width + 1:].reshape(width, rank)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample_size: int = 16_000, min_docs: int = 5,
                 rank: int = 4, steps: int = 300, penalty: float = 1e-5) -> FactorizationMachine:
    """Train on about ``sample_size`` labelled documents whose ids meet ``learn``.

    Terms in fewer than ``min_docs`` of them, and those that neither alone nor together with
    others tell the classes apart better than chance, are left out.  Without labels of both classes
    every text gets the same score.
    """
    sample = labelled_sample(docs, labels, label, learn, id_col, text_col, sample_size)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found, doc = _terms(batch.column(0))
            pairs = np.unique(doc.astype(np.uint64) << np.uint64(32) | found)
            bounds = np.searchsorted(pairs >> np.uint64(32), np.arange(batch.num_rows + 1))
            data = (pairs & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([data[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()), batch.column(1)],
                names=["terms", "label"])

    rows = sample.mapInArrow(terms, "terms binary, label double").toArrow()
    label_of = rows.column("label").to_numpy()
    if not 0 < label_of.sum() < len(label_of):
        return _constant(label_of, rank)
    by_doc = [np.frombuffer(x.as_buffer(), "<u4") for chunk in rows.column("terms").chunks for x in chunk]
    of_doc = np.repeat(np.arange(len(by_doc)), [len(x) for x in by_doc])
    return _train(of_doc, np.concatenate(by_doc), label_of, min_docs, rank, steps, penalty)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: the id and ``score``, the probability of being toxic.

    A null or empty text has no terms and gets the model's base score.  Repeated rows
    give repeated results, an empty table none; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse = np.zeros(1 << _COARSE, dtype=bool)
        coarse[model.terms >> (32 - _COARSE)] = True
        for batch in small_batches(batches, text_col):
            found, doc = _terms(batch.column(1))
            likely = coarse[found >> (32 - _COARSE)]
            found, doc = found[likely], doc[likely]
            at = np.minimum(np.searchsorted(model.terms, found), max(len(model.terms) - 1, 0))
            known = model.terms[at] == found if len(found) else np.zeros(0, bool)
            present = np.zeros((batch.num_rows, len(model.terms)))
            present[doc[known], at[known]] = 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(present), pa.float64())],
                                             names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double")
