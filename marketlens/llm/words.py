"""Words of Arrow text columns as NumPy arrays, for code that runs in tasks.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, a
term a run of ASCII letters, digits and characters outside ASCII; A-Z are
lower-cased. Everything works on the column's UTF-8 bytes, so no
Python string is made per word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled at once; a longer document is handled alone. The arrays
#: made of it take dozens of times as much, and small ones stay in the processor's cache.
CHUNK_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that part terms: all of ASCII but letters and digits.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class _Powers:
    """Powers of the base and of its inverse, grown as needed. Each process
    makes its own; they are not sent along with functions that use them."""

    def __init__(self) -> None:
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __reduce__(self):
        return type(self), ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            grown = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                p = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
                p[0] = 1
                grown.append(np.multiply.accumulate(p))
            self.tables = tuple(grown)
        return self.tables


_POWERS = _Powers()


def text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES, chunk_rows: int | None = None
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets into the bytes)`` of slices of
    about ``chunk_bytes`` and at most ``chunk_rows``. Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(column), lo + (chunk_rows or len(column)))
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, words per row)`` of all words, the runs of bytes that
    ``breaks`` does not mark; no word spans two rows."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes (signed) of the lower-cased byte spans, the same for
    equal spans anywhere: differences of one running polynomial hash."""
    powers, inverses = _POWERS.upto(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * powers[: len(data)], out=running[1:])
    h = (running[ends] - running[starts]) * inverses[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h.view(np.int64)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of every word, words per row)``."""
    starts, ends, counts = word_bounds(data, offsets, breaks)
    return span_hashes(data, starts, ends), counts
