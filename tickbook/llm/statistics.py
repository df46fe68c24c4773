"""Statistics of whole documents, computed for an Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickbook.llm.textops import LOWER, NOT_SPACE, joined, runs, span_hashes

#: Kinds of bytes: characters of each kind are counted per document.
_KINDS = {"space": " ", "newline": "\n", "digit": "0123456789", "stop": ".!?", "comma": ",;:", "pipe": "|",
          "quote": "'\"()[]{}", "symbol": "#$%&*+/<=>@\\^_`~-"}
NAMES = ["chars", *_KINDS, "lower", "upper", "beyond_ascii", "control", "words", "word_chars", "long_words",
         "short_words", "repeated_next_word", "distinct_words", "top_word", "lines", "repeated_lines"]

_CLASS = np.full(256, 15, dtype=np.uint8)  # control
for _i, _chars in enumerate(_KINDS.values()):
    _CLASS[[ord(c) for c in _chars]] = _i
_CLASS[97:123], _CLASS[65:91], _CLASS[128:192], _CLASS[192:] = 10, 11, 12, 13


def _most_and_distinct(doc: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document, how often its commonest value occurs and how many distinct values it has."""
    keys = np.sort(doc.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[edges] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(count)
    np.maximum.at(most, owner, np.diff(np.append(edges, len(keys))))
    return most, np.bincount(owner, minlength=count)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``NAMES`` for every text: its characters (as a logarithm), the
    share of each kind among them, and shares of its words and lines.

    A null or empty text has zeros throughout.
    """
    n = len(texts)
    data, starts, ends = joined(texts)
    doc = np.repeat(np.arange(n), ends - starts + 1)
    kinds = np.bincount(doc * 16 + _CLASS[data[1:]], minlength=16 * n).reshape(n, 16).astype(float)
    kinds[:, 1] -= 1  # the line break after each text
    chars = kinds.sum(axis=1) - kinds[:, 12]  # without continuation bytes
    share = lambda part, whole: part / np.maximum(whole, 1)

    first, last = runs(NOT_SPACE[data])
    size, word_doc = last - first, np.searchsorted(starts, first, "right") - 1
    hashes = span_hashes(LOWER[data], first, last)
    per_doc = lambda values: np.bincount(word_doc, values, minlength=n)
    count = np.bincount(word_doc, minlength=n)
    same = np.append((hashes[1:] == hashes[:-1]) & (word_doc[1:] == word_doc[:-1]), False)[:len(hashes)]
    most, distinct = _most_and_distinct(word_doc, hashes, n)

    line_first, line_last = runs(data != 10)
    line_doc = np.searchsorted(starts, line_first, "right") - 1
    lines = np.bincount(line_doc, minlength=n)
    _, distinct_lines = _most_and_distinct(line_doc, span_hashes(data, line_first, line_last), n)

    return np.column_stack([
        np.log1p(chars), *(share(kinds[:, i], chars) for i in range(len(_KINDS))),
        share(kinds[:, 10], chars), share(kinds[:, 11], chars), share(kinds[:, 13], chars), share(kinds[:, 15], chars),
        np.log1p(count), share(per_doc(size), count), share(per_doc(size > 12), count), share(per_doc(size < 3), count),
        share(per_doc(same), count), share(distinct, count), share(most, count),
        share(lines, count), share(lines - distinct_lines, lines)])
