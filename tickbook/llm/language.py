"""Language identification with bit-sliced Bloom filters of n-grams.

For every language, the byte 4-grams that make up at least ``share`` of its
training text are put into a Bloom filter.  The filters of eight languages
share one byte per cell, one bit each, so that a lookup returns at once all
languages that hold an n-gram.  A text's n-grams are looked up, the bits are
counted per language, the counts are corrected for the filter's false
positives, and the language with the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.sampling import hashed_below
from tickbook.llm.textops import joined, mix, small_batches

#: Cells of a filter: with more than a thousand languages fewer, so that all filters take about ``FILTER_BYTES``.
CELLS, LEAST_CELLS = 1 << 20, 1 << 18
FILTER_BYTES = 128 << 20
#: Languages whose n-grams are fetched at once.
_BLOCK = 256
UNKNOWN = "und"
#: Lower-cases A-Z and turns ASCII characters that are no letters into spaces.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)],
                    dtype=np.uint8)


class LanguageFilters(NamedTuple):
    languages: list[str]  # most frequent first, which decides ties
    slices: np.ndarray    # one row of cells for every eight languages
    false_rate: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All 4-grams of the texts as 32-bit values, each text's first gram and
    number of grams, and whether it has an ASCII letter."""
    data, starts, ends = joined(texts)
    data = np.append(_LETTERS[data], np.uint8(32))
    grams = np.ndarray((len(data) - 3,), dtype="<u4", buffer=data, strides=(1,)).copy()
    letters = np.cumsum((data >= 97) & (data <= 122))
    return grams, starts - 1, np.maximum(ends - starts - 1, 0), letters[ends] > letters[starts - 1]


def _sums(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first + count] - total[first]


def fit_languages(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id", docs_per_language: int = 2000, share: float = 5e-5) -> LanguageFilters:
    """Learn the filters from a sample of about ``docs_per_language`` documents
    of every language.

    A language holds at most ``1 / share`` n-grams, whatever the size of the sample.
    """
    usable = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (usable.groupBy(F.col(lang_col).alias("lang")).count()
              .orderBy(F.desc("count"), "lang").collect())
    languages = [r["lang"] for r in counts]
    if not languages:
        return LanguageFilters([], np.zeros((0, CELLS), np.uint8), np.zeros(0))
    rates = docs.sparkSession.createDataFrame(
        [(r["lang"], i, min(1.0, docs_per_language / r["count"])) for i, r in enumerate(counts)],
        "_lang string, _number long, _rate double")
    sample = (usable.select(F.col(lang_col).alias("_lang"), F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(rates), "_lang").where(hashed_below(F.col("_rate"), "_id")).select("_number", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            grams, first, size, _ = _grams(batch.column(1))
            langs = batch.column(0).to_numpy().astype(np.uint64)
            where = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys, n = np.unique(np.repeat(langs << np.uint64(32), size) | grams[where], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], names=["key", "n"])

    counted = (sample.mapInArrow(count, "key long, n long")
               .groupBy("key").agg(F.sum("n").alias("n")).withColumn("lang", F.shiftright("key", 32)).persist())
    least = counted.groupBy("lang").agg((F.sum("n") * share).alias("least"))
    kept = counted.join(F.broadcast(least), "lang").where("n >= least").select("key", "lang")

    parts = (len(languages) + 7) // 8
    cells = CELLS
    while cells > LEAST_CELLS and parts * cells > FILTER_BYTES:
        cells //= 2
    slices = np.zeros((parts, cells), np.uint8)
    for start in range(0, len(languages), _BLOCK):
        block = kept.where(F.col("lang").between(start, start + _BLOCK - 1)).toPandas().astype(np.int64)
        lang = block["lang"].to_numpy()
        for at in _cells(block["key"].to_numpy().astype(np.uint64) & np.uint64(0xFFFFFFFF), cells):
            np.bitwise_or.at(slices, (lang // 8, at), (1 << (lang % 8)).astype(np.uint8))
    counted.unpersist()
    filled = np.array([np.count_nonzero(slices[i // 8] >> (i % 8) & 1) for i in range(len(languages))]) / cells
    return LanguageFilters(languages, slices, filled ** 2)


def _cells(grams: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of every n-gram, in a filter of ``cells`` cells (a power of two)."""
    spread = mix(grams.astype(np.uint64))
    last = np.uint64(cells - 1)
    return (spread & last).astype(np.int64), (spread >> np.uint64(44) & last).astype(np.int64)


def _predict(model: LanguageFilters, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    grams, first, size, has_letter = _grams(texts)
    one, two = _cells(grams, model.slices.shape[1])
    counts = np.empty((len(texts), len(model.languages)))
    for part, cells in enumerate(model.slices):
        found = cells[one] & cells[two]
        for bit in range(min(8, len(model.languages) - 8 * part)):
            counts[:, 8 * part + bit] = _sums(found >> bit & 1, first, size)
    counts = np.maximum((counts - size[:, None] * model.false_rate) / (1 - model.false_rate), 0)
    best = counts.argmax(axis=1)
    score = (counts.max(axis=1) + 1e-9) / (counts.sum(axis=1) + 1e-9 * len(model.languages))
    for i in np.flatnonzero(~has_letter):
        has_letter[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), has_letter.tolist())]
    return names, np.where(has_letter, score, 0.0)


def identify_languages(docs: DataFrame, model: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: the id, ``lang_pred`` and ``score`` (its share of the corrected counts).

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text when the model knows no language.  A text without any known n-gram gets
    the most frequent language with a low score.  Repeated rows give repeated
    results, an empty table none; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    rows = max(1, min(4096, (1 << 22) // max(1, len(model.languages))))  # a count for each text and language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, rows=rows):
            names, score = (_predict(model, batch.column(1)) if model.languages
                            else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                             names=[id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")
