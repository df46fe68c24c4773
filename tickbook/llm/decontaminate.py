"""Benchmark decontamination by pigeonhole edit matching.

A document leaks a test item when some passage of it can be turned into the
item by at most ``errors`` edits for each of the item's characters.  An item with a budget of k
edits is cut into k + 1 pieces: in any such passage one piece is untouched.
All pieces are searched at once, and around each exact hit the edit distance
is computed with Myers' bit-parallel method, one machine operation for a whole
column of the distance table.

Texts are compared as lower-cased words with single spaces between them.  Test
items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.rows import keep_rows
from tickbook.llm.textops import plain_words, small_batches

BLOCK_BYTES = 8 << 20


class Leak(NamedTuple):
    item: object
    edits: int
    start: int
    end: int


def best_passage(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``item`` and any passage of ``text``, and
    where the first such passage ends (Myers 1999, in its searching form)."""
    size, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    more, less, score = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = same | less
        down = (((same & more) + more) ^ more) | same
        plus, minus = less | (full & ~(down | more)), more & down
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = (plus << 1) & full, (minus << 1) & full
        more, less = minus | (full & ~(across | plus)), plus & across
        if score < best:
            best, end = score, at
    return best, end


class LeakFinder:
    """Searches texts for all items of one block."""

    def __init__(self, items: list[tuple[object, bytes]], errors: float) -> None:
        import ahocorasick
        self.items, self.errors = items, errors
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            count = int(errors * len(item)) + 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(item[a:b].decode("latin-1"), []).append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[Leak]:
        """Per item the best passage within its budget, as bounds in the normalised text."""
        line = b" ".join(plain_words(text))
        if not self.items or not line:
            return []
        shifts: dict[int, set[int]] = {}
        for last, (size, where) in self.pieces.iter(line.decode("latin-1")):
            for number, offset in where:
                shifts.setdefault(number, set()).add(last + 1 - size - offset)
        found = []
        for number, at in shifts.items():
            name, item = self.items[number]
            budget, checked, best = int(self.errors * len(item)), None, None
            for shift in sorted(at):
                if checked is not None and shift <= checked:
                    continue  # within the last window
                start = max(0, shift - budget)
                window = line[start:shift + len(item) + 2 * budget + 1]
                checked = shift + budget
                edits, end = best_passage(item, window)
                if edits <= budget and (best is None or edits < best.edits):
                    best = Leak(name, edits, max(0, start + end - len(item)), start + end)
                if edits == 0:
                    break
            if best:
                found.append(best)
        return sorted(found, key=lambda x: (x.start, x.end, str(x.item)))


def _is_evidence(item: bytes, min_words: int, min_length: int) -> bool:
    """Whether a passage like ``item`` is unlikely to arise by chance: it has enough
    words or, as many scripts put no spaces between them, enough characters."""
    text = item.decode("utf-8")
    length = sum(3 if east_asian_width(c) in "WF" else 1 for c in text)
    return len(text.split(" ")) >= min_words or length >= min_length


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_words: int,
            min_length: int) -> Iterator[list[tuple[object, bytes]]]:
    """The test items in blocks of about ``BLOCK_BYTES``, by a hash of their text."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    count = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).distinct().collect()
        plain = [(r["item"], b" ".join(plain_words(r["text"]))) for r in rows]
        yield [(item, text) for item, text in plain if text and _is_evidence(text, min_words, min_length)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.08, min_words: int = 5,
               min_length: int = 24, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it leaks: the id, ``item``,
    ``edits`` and the ``passage`` (normalised text, at most a few characters off at its start).

    Items of fewer than ``min_words`` words and ``min_length`` characters are no evidence of a
    leak and are left out, as are null items.  A Chinese, Japanese or Korean character
    counts as three, since it says about as much as three letters.  A null or empty document leaks nothing.  Repeated rows
    give repeated results, an empty table none; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()

    def search(items: list[tuple[object, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = LeakFinder(items, errors)
            for batch in small_batches(batches, text_col):
                ids, leaks, passages = [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    if found := find(text):
                        line = b" ".join(plain_words(text))
                        ids += [row] * len(found)
                        leaks += found
                        passages += [line[x.start:x.end].decode("utf-8", "ignore") for x in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids, pa.int64())), pa.array([x.item for x in leaks]).cast(kind),
                     pa.array([x.edits for x in leaks], pa.int64()), pa.array(passages, pa.string())],
                    names=[id_col, "item", "edits", "passage"])

        return docs.select(id_col, text_col).mapInArrow(
            run, f"`{id_col}` {id_type}, item {item_type}, edits long, passage string")

    from pyspark.sql.pandas.types import to_arrow_type
    kind = to_arrow_type(benchmark.schema[item_col].dataType)
    return reduce(DataFrame.unionAll, map(search, _blocks(benchmark, item_col, item_text_col, min_words, min_length)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.08, min_words: int = 5,
                  min_length: int = 24, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all columns, that leak no test item (see :func:`find_leaks`)."""
    for items in _blocks(benchmark, item_col, item_text_col, min_words, min_length):
        def clean(items: list[tuple[object, bytes]] = items):
            find = LeakFinder(items, errors)
            return lambda texts: [not find(text) for text in texts.to_pylist()]

        docs = keep_rows(docs, text_col, clean)
    return docs
