"""Vectorised text helpers for Arrow batches: joined UTF-8 buffers, word spans and hashes.

All work on whole batches of texts at once, so per-document Python code stays
small.  A null text counts as empty everywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_WINDOW = 1 << 20
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that are not white space (space and tab to carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The lower-cased (A-Z) runs of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def small_batches(batches: Iterator[pa.RecordBatch], text: str,
                  limit: int = PIECE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``rows`` rows and ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends, start = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one UTF-8 buffer with a newline before, between and after
    them, and each text's start and end in it."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    body = np.frombuffer(pc.binary_join(rows, "\n")[0].as_buffer() or b"", dtype=np.uint8)
    data = np.full(len(body) + 2, 10, dtype=np.uint8)
    data[1:-1] = body
    ends = 1 + np.cumsum(sizes) + np.arange(len(texts))
    return data, ends - sizes, ends


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; the first and last value are false."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return edges[::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(radix: int) -> np.ndarray:
    table = np.full(_WINDOW + 1, radix, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_TABLES: list[np.ndarray] = []


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap.

    Within a window, prefix sums of ``byte * radix ** position`` give any span's
    polynomial by one subtraction; the inverse power makes it independent of the
    position.  Spans longer than a window are hashed one by one.
    """
    if not _TABLES:
        _TABLES.extend((_powers(_RADIX), _powers(_RADIX_INVERSE)))
    power, inverse = _TABLES
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = int(np.searchsorted(ends, at + _WINDOW, "right"))
        if j <= i:
            digest = hashlib.blake2b(data[at:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i], i = int.from_bytes(digest, "little"), i + 1
            continue
        size = int(ends[j - 1]) - at
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[at:at + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        first, last = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[last] - sums[first]) * inverse[first]
        i = j
    return mix(out)


def words(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased (A-Z) words, and the bounds of each text's words
    in them; ``inside`` tells for each byte value whether it belongs to a word."""
    data, starts, _ = joined(texts)
    data = LOWER[data]
    first, last = runs(inside[data])
    return span_hashes(data, first, last), np.append(np.searchsorted(first, starts), len(first))
