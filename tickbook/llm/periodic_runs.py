"""Periodic runs: stretches in which a text says the same few words again and again.

A run is a stretch of at least ``LEAST`` words that repeats its first
``period`` words at least ``TIMES`` times, and that no neighbouring word extends.
Generated text that got stuck and pasted filler show up as such runs.

A run of period ``p`` agrees with itself ``p`` words on.  Pairs of positions
``i``, ``i + p`` on a grid whose width grows with ``p`` meet every run, so a text of
``n`` words needs about ``n log n`` of them.  From each pair the agreement is
extended both ways.  An extension compares a few words until both
positions are in a difference cover, a set of sampled positions; the suffixes
from there on are sorted, and the smallest agreement between neighbours in
that order, taken from a sparse table, gives the rest at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textops import small_batches

LEAST = 24
TIMES = 3
#: Residues modulo 21 whose differences are all residues.
_COVER = np.array([0, 1, 4, 14, 16])
_CYCLE = 21
#: For each distance of two positions, the sampled residue at which the first one waits for the second.
_MEET = np.array([next(a for a in _COVER if (a + d) % _CYCLE in _COVER) for d in range(_CYCLE)])
_PAIRS = 1 << 20


class Extensions:
    """Tells how many words agree from any two positions of a sequence on.

    The last word of the sequence must occur nowhere else in it."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, words.min(initial=0) - 1 - np.arange(_CYCLE))
        chains = [np.arange(r, len(words), _CYCLE) for r in _COVER]
        self._start = np.zeros(_CYCLE, np.int64)
        self._start[_COVER] = np.cumsum([0, *map(len, chains[:-1])])
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, _CYCLE)[np.concatenate(chains)]
        self._sort(np.unique(np.ascontiguousarray(blocks).view(f"V{blocks.itemsize * _CYCLE}").ravel(),
                             return_inverse=True)[1].ravel())

    def _sort(self, rank: np.ndarray) -> None:
        """Rank the sampled suffixes by their blocks of words, and keep how many blocks neighbours share."""
        size, levels = len(rank), [rank]
        while rank.max() < size - 1:
            later = np.minimum(np.arange(size) + (1 << len(levels) - 1), size - 1)
            rank = np.unique(rank * size + rank[later], return_inverse=True)[1].ravel()
            levels.append(rank)
        order = np.argsort(rank)
        shared = np.zeros(max(size - 1, 0), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            a, b = (np.minimum(x + shared, size - 1) for x in (order[:-1], order[1:]))
            shared += (levels[k][a] == levels[k][b]).astype(np.int64) << k
        self._rank, self._least = rank, [shared]
        while len(self._least[-1]) > (half := 1 << len(self._least) - 1):
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def _scan(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
        """Agreeing words from ``i`` and ``j`` on, counted one by one up to ``limit``."""
        found, left = np.zeros(len(i), np.int64), np.arange(len(i))
        limit = np.broadcast_to(limit, len(i))
        for step in range(_CYCLE):
            left = left[limit[left] > step]
            left = left[self.words[i[left] + step] == self.words[j[left] + step]]
            if not len(left):
                break
            found[left] += 1
        return found

    def agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Agreeing words from positions ``i`` and ``j`` (never equal) on."""
        wait = (_MEET[(j - i) % _CYCLE] - i) % _CYCLE
        found = self._scan(i, j, wait)
        at = np.flatnonzero(found == wait)
        i, j = i[at] + wait[at], j[at] + wait[at]
        x, y = (self._rank[self._start[p % _CYCLE] + p // _CYCLE] for p in (i, j))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        words = np.zeros(len(at), np.int64)
        for k in np.unique(level):
            of = level == k
            words[of] = np.minimum(self._least[k][low[of]], self._least[k][high[of] - (1 << k)]) * _CYCLE
        found[at] += words + self._scan(i + words, j + words, _CYCLE)
        return found


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods that meet every run, in blocks of bounded size.

    A run agrees with itself over ``max(LEAST - p, (TIMES - 1) * p)`` words or more; a grid half as wide has a position in
    the first half of them."""
    periods = np.where(sizes >= LEAST, sizes // TIMES, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(LEAST - period, (TIMES - 1) * period) // 2
    points = -(-(sizes[text] - period) // width)
    total = np.cumsum(points)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(total, total[a] - points[a] + _PAIRS, "right")))
        each = points[a:b]
        number = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        yield np.repeat(starts[text[a:b]], each) + number * np.repeat(width[a:b], each), np.repeat(period[a:b], each)
        a = b


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, a row each, by start, then period.

    ``words`` are the numbered words of all texts, with a number that occurs
    nowhere else before, between and after them."""
    forward = backward = None
    found = [np.zeros((0, 3), np.int64)]
    for i, period in _grid(starts, sizes):
        close = np.ones(len(i), bool)
        for step in range(LEAST // TIMES):  # as many words agree from the grid's position on, at least
            at = np.flatnonzero(close)
            close[at] = words[i[at] + step] == words[np.minimum(i[at] + period[at] + step, len(words) - 1)]
        i, period = i[close], period[close]
        if not len(i):
            continue
        if forward is None:
            forward, backward = Extensions(words), Extensions(words[::-1])
        start = i - backward.agree(len(words) - i, len(words) - i - period)
        end = i + period + forward.agree(i, i + period)
        long = end - start >= np.maximum(LEAST, TIMES * period)
        found.append(_smallest_periods(np.stack((start, end, period), 1)[long]))
    runs = _smallest_periods(np.concatenate(found))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch: it also has every multiple of its period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _describe(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([len(x) for x in split], np.int64)
    starts = 1 + np.cumsum(sizes + 1) - sizes - 1
    flat = [word for words in split for word in words]
    words = np.empty(len(flat) + len(split) + 1, np.int64)
    inside = np.ones(len(words), bool)
    inside[np.append(starts - 1, len(words) - 1)] = False
    words[inside] = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy()
    words[~inside] = -1 - np.arange(len(split) + 1)

    runs = find_runs(words, starts, sizes)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    short = [b" ".join(x) for x in split]
    for t in np.unique(text).tolist():
        short[t] = b" ".join([w for w, keep in zip(split[t], kept[starts[t]:starts[t] + sizes[t]].tolist()) if keep])
    columns = [pa.array(c) for c in (runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2])]
    bounds = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.array(sizes), listed, pa.array(short, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_words``, ``runs`` (``start``, ``length`` and ``period``, in
    words from 0) and ``collapsed``, the text with each run cut to its first period.

    Words are separated by white space; ``collapsed`` joins them by single
    spaces.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows give repeated results, an empty table none; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield pa.RecordBatch.from_arrays([batch.column(0), *_describe(batch.column(1))],
                                             names=[id_col, "n_words", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _more_often(x: Column, y: Column) -> Column:
    """Whether run ``x`` repeats its period more often than ``y``, in whole numbers."""
    return x["length"] * y["period"] > y["length"] * x["period"]


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, the run that repeats most often (the first of
    equals), and checksums of all runs and of the collapsed text.

    Without a run its four columns are null.
    """
    best = F.aggregate("runs", F.get("runs", 0), lambda x, y: F.when(_more_often(y, x), y).otherwise(x))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, id_col, text_col)
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
