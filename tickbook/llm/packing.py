"""Cost-balanced packing of documents into training sequences of a fixed token length.

A document's attention cost is estimated as ``linear * tokens + quadratic *
tokens ** 2`` (attention stays within a document).  Documents are taken in
descending length, and each goes whole to the sequence of lowest cost that has
room for it, so that all sequences take about equally long to train on.  What
fits nowhere whole is cut and fills the gaps, so sequences have no padding.

Each task packs the documents it reads, in blocks of a bounded number of
documents: token ids never cross the network, and no task holds more than a
block.  What a block leaves over opens the next one; the last rest of a task
goes to sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickbook.llm.textops import small_batches

_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_CACHED_WORDS = 500_000
_GROUP = 500  # new words encoded together


#: How byte-level tokenizers split text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merger(definition: str):
    """The same tokenizer in a library that encodes new words several times faster.

    It takes ids for merge priorities; None where the definition numbers its merges otherwise."""
    import tiktoken
    model = json.loads(definition)["model"]
    vocabulary = model["vocab"]
    pairs = [x if isinstance(x, str) else " ".join(x) for x in model["merges"]]
    if any(vocabulary[x.replace(" ", "")] != i for i, x in enumerate(pairs, 256)):
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(pairs)}
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _Encoder:
    """Token ids of texts by a byte-level BPE tokenizer, as little-endian 32-bit bytes.

    Such tokenizers never merge across a space that stands between two other
    characters, so ids are kept per word.  A text with any other white space
    next to a space is encoded as a whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = _merger(definition)
        self.known: dict[str, bytes] = {}
        self.heads: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _encode_words(self, text: str) -> np.ndarray:
        if self.merger is None or any(token in text for token in self.special):
            return self._encode([text])[0]
        return np.array(self.merger.encode_ordinary(text), dtype="<u4")

    def _learn(self, new: list[str]) -> None:
        for at in range(0, len(new), _GROUP):
            group = new[at:at + _GROUP]
            ids = self._encode_words(" " + " ".join(group))
            bounds = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * 4
            if len(bounds) == len(group) + 1:
                data = ids.tobytes()
                self.known.update((w, data[a:b]) for w, a, b in zip(group, bounds.tolist(), bounds[1:].tolist()))

    def _learn_heads(self, new: list[str]) -> None:
        """First words, which have no space before them."""
        self.heads.update((w, ids.tobytes()) for w, ids in zip(new, self._encode(new)))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for words in (self.known, self.heads):
            if len(words) > _CACHED_WORDS:
                words.clear()
        split = [text.split(" ") for text in texts]
        firsts = [parts.pop(0) for parts in split]
        new = set().union(*split).difference(self.known)
        self._learn([w for w in new if w and not w[0].isspace() and not w[-1].isspace()])
        self._learn_heads([w for w in set(firsts).difference(self.heads) if len(w) < 100])
        for text, first, parts in zip(texts, firsts, split):
            try:
                if parts and (not first or first[-1].isspace()):
                    raise KeyError(first)
                yield self.heads[first] + b"".join(map(self.known.__getitem__, parts))
            except KeyError:
                yield self._encode([text])[0].tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One encoder for all tasks of a worker process, with the words that it has learned."""
    return _Encoder(definition)


def _assign(sizes: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Places ``(document, start, length, sequence, offset)`` that fill
    ``sum(sizes) // capacity`` sequences; tokens beyond them get sequence -1."""
    count = int(sizes.sum()) // capacity
    room, cost = np.full(count, capacity), np.zeros(count)
    placed, cut = [], []
    for doc in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[doc])
        open_cost = np.where(room >= size, cost, np.inf)
        best = int(open_cost.argmin()) if count else -1
        if best < 0 or open_cost[best] == np.inf:
            cut.append(doc)
            continue
        placed.append((doc, 0, size, best, capacity - int(room[best])))
        room[best] -= size
        cost[best] += linear * size + quadratic * size * size
    gaps = [s for s in np.argsort(cost, kind="stable").tolist() if room[s]]
    for doc in cut:
        start, size = 0, int(sizes[doc])
        while start < size and gaps:
            take = min(size - start, int(room[gaps[0]]))
            placed.append((doc, start, take, gaps[0], capacity - int(room[gaps[0]])))
            room[gaps[0]] -= take
            start += take
            if not room[gaps[0]]:
                gaps.pop(0)
        if start < size:
            placed.append((doc, start, size - start, -1, 0))
    return placed


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
         linear: float = 1.0, quadratic: float = 1 / 2048, block: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack every document; one row per piece of a document.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian 32-bit token ids), ``doc_tokens`` (with
    the closing ``end_id``), ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text is the end token alone.  Repeated rows are packed
    each on its own; a null id is kept.  An empty table gives no rows.  Other
    columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(definition), np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 36
        schema: pa.Schema | None = None
        waiting: list[tuple[object, int, bytes, int]] = []  # id, start, ids, document's tokens
        ready: list[tuple] = []

        def emit() -> pa.RecordBatch:
            columns = list(zip(*ready)) or [[]] * 7
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        def place(capacity_now: int) -> None:
            nonlocal next_sequence
            sizes = np.array([len(x[2]) // 4 for x in waiting], dtype=np.int64)
            rest = []
            for doc, start, length, sequence, offset in _assign(sizes, capacity_now, linear, quadratic):
                key, before, ids, total = waiting[doc]
                part = ids[4 * start:4 * (start + length)]
                if sequence < 0:
                    rest.append((key, before + start, part, total))
                else:
                    ready.append((key, before + start, length, part, total, next_sequence + sequence, offset))
            next_sequence += int(sizes.sum()) // capacity_now
            waiting[:] = rest

        for batch in small_batches(batches, text_col, 1 << 20):
            if schema is None:
                schema = pa.schema([batch.schema.field(0), *(pa.field(n, pa.binary() if n == "ids" else pa.int64())
                                    for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])
            for key, ids in zip(batch.column(0).to_pylist(), encode([x or "" for x in batch.column(1).to_pylist()])):
                ids += end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    ready.append((key, start, capacity, ids[4 * start:4 * (start + capacity)], total, next_sequence, 0))
                    next_sequence += 1
                if whole < total:
                    waiting.append((key, whole, ids[4 * whole:], total))
                if len(waiting) >= block:
                    place(capacity)
            yield emit()
        place(capacity)
        while waiting:
            place(1 << ((sum(len(x[2]) for x in waiting) // 4).bit_length() - 1))
        if schema is not None:
            yield emit()

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {_SCHEMA}")
