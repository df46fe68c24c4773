"""Personal data by weak supervision: labelers vote, and a classifier learns from their votes.

1. Patterns find candidate spans; labelers vote on each (``pii_labelers``).
2. Expectation-maximisation estimates, without any marked text, how reliable
   each labeler is and how likely each candidate is personal data.
3. A logistic span classifier learns these likelihoods from votes, kind and
   length, and decides on the uncertain candidates.

Candidates with the same kind, votes and length class are alike to all of this, so
steps 2 and 3 work on counts of such profiles.  Their number is bounded by
the labelers, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.pii_labelers import KINDS, LABELERS, candidates
from tickbook.llm.textops import small_batches
from tickbook.session import shared_dir

_LENGTHS = (8, 12, 16, 24, 40)
_SPAN = "struct<kind: string, start: long, end: long, certain: boolean, profile: long>"
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_()),
                         ("profile", pa.int64())])


def _profile(kind: int, votes: list[int], length: int) -> int:
    """Kind, length class and votes as digits of one number."""
    value = kind * (len(_LENGTHS) + 1) + sum(length >= x for x in _LENGTHS)
    for vote in votes:
        value = 3 * value + vote + 1
    return value


def _unfold(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes and length classes of profiles."""
    votes = np.column_stack([profiles // 3 ** i % 3 - 1 for i in reversed(range(len(LABELERS)))])
    kind, length = np.divmod(profiles // 3 ** len(LABELERS), len(_LENGTHS) + 1)
    return kind, votes, length


def estimate_votes(kind: np.ndarray, votes: np.ndarray, count: np.ndarray, steps: int = 50) -> np.ndarray:
    """Expectation-maximisation: the probability that each profile is personal data.

    Labelers err independently; one that abstains says nothing.  Reliabilities
    are estimated over all kinds, the share of personal data for each kind.
    The start is the majority's view, which also fixes what the two classes mean.
    """
    belief = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(steps):
        yes, no = count * belief, count * (1 - belief)
        share = (np.bincount(kind, yes, len(KINDS)) + 1) / (np.bincount(kind, count, len(KINDS)) + 2)
        log_odds = np.log(share / (1 - share))[kind]
        for vote in votes.T:
            right = (yes[vote == 1].sum() + 3) / (yes[vote != 0].sum() + 4)
            wrong = (no[vote == 1].sum() + 1) / (no[vote != 0].sum() + 4)
            log_odds += np.where(vote == 1, np.log(right / wrong), np.where(vote == -1, np.log((1 - right) / (1 - wrong)), 0))
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def train_spans(profiles: np.ndarray, count: np.ndarray, steps: int = 100) -> np.ndarray:
    """The span classifier's probability for every profile, by logistic regression (Newton's method)."""
    kind, votes, length = _unfold(profiles)
    target = estimate_votes(kind, votes, count)
    rows = np.column_stack([np.eye(len(KINDS))[kind], np.eye(len(_LENGTHS) + 1)[length], votes == 1, votes == -1]).astype(float)
    weights = np.zeros(rows.shape[1])
    size = count / count.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (size * (p - target)) + 1e-3 * weights
        curve = (rows * (size * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, float(np.abs(step).max()))
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``spans`` (kind, start, end, certain, score), by start.

    Positions count characters; ends are exclusive.  Spans of certain form are always
    reported, others where the classifier gives at least ``least``.  A null or empty
    text has no spans.  Repeated rows give repeated results, an empty table
    none; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            found = [[{"kind": c.kind, "start": c.start, "end": c.end, "certain": c.certain,
                       "profile": _profile(KINDS.index(c.kind), [vote(c) for vote in LABELERS], c.end - c.start)}
                      for c in candidates(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(_ARROW_SPAN))],
                                             names=[id_col, "found"])

    found = docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {id_type}, found array<{_SPAN}>").checkpoint()
    counts = found.select(F.explode("found.profile").alias("profile")).groupBy("profile").count().toPandas()
    score = {}
    if len(counts):
        profiles = counts["profile"].to_numpy()
        score = dict(zip(profiles.tolist(), train_spans(profiles, counts["count"].to_numpy().astype(float)).tolist()))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{**x, "score": score[x["profile"]]} for x in row if x["certain"] or score[x["profile"]] >= least]
                     for row in batch.column(1).to_pylist()]
            kind = pa.struct([*list(_ARROW_SPAN)[:4], ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], names=[id_col, "spans"])

    return found.mapInArrow(decide, f"`{id_col}` {id_type}, spans array<{_SPAN.replace('profile: long', 'score: double')}>")
