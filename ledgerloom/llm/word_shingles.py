"""Hashed word shingles of whole Arrow string columns, computed on their UTF-8 bytes.

Words are maximal runs of anything but ASCII white space; A-Z count as a-z. The hashes have
64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def text_chunks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` of text, one row at
    least: first row, end row, the run's bytes, and the offsets of its rows in them. Null
    texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


class ShingleHasher:
    """Hashes words and shingles of ``size`` words; keeps its tables between calls."""

    def __init__(self, size: int = 5):
        self.size = size
        self._grow(1 << 20)

    def _grow(self, n: int) -> None:
        self._up = _powers(_BYTE_BASE, n)
        self._down = _powers(pow(_BYTE_BASE, -1, 1 << 64), n)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and the offsets of each row's words."""
        if len(data) >= len(self._up):
            self._grow(2 * len(data))
        gap = _SPACE[data]
        before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        before[1:], after[:-1] = gap, gap
        before[offsets], after[offsets] = True, True
        start = np.flatnonzero(before[:-1] & ~gap)
        end = np.flatnonzero(after[1:] & ~gap) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=total[1:])
        hashes = mix((total[end] - total[start]) * self._down[start])
        return hashes, np.searchsorted(start, offsets)

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every shingle in order, and the offsets of each row's shingles. A row
        with fewer than ``size`` words has one, of all its words; without words, none."""
        words, at = self.words(data, offsets)
        count = np.diff(at)
        n = np.where(count >= self.size, count - self.size + 1, np.minimum(count, 1))
        out = np.zeros(n.sum(), np.uint64)
        ends = np.concatenate([[0], np.cumsum(n)])
        first = np.repeat(at[:-1] - ends[:-1], n) + np.arange(len(out))
        room = np.repeat(count, n)
        short = np.flatnonzero(room < self.size)
        padded = np.concatenate([words, np.zeros(self.size, np.uint64)])
        for k in range(self.size):
            factor = np.uint64(pow(_WORD_BASE, k + 1, 1 << 64))
            part = padded[first + k] * factor
            part[short[room[short] <= k]] = 0
            out += part
        return mix(out), ends
