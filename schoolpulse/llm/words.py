"""Vectorised words and word-sequence hashes of Arrow text columns, shared by the text operators.

A word is a maximal run of bytes other than blank and the control characters
9 to 13. Words and runs of words are known by 64-bit polynomial hashes, which
NumPy takes from running sums: no Python loop goes over words. Hashes are the
same in every process. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Text hashed at once; a longer single text makes a longer chunk of its own."""

_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if size > CHUNK_BYTES * 2:  # a very long text: not worth keeping
            return both[0], both[1]
        _powers[base] = (both[0], both[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _STEP) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds, whatever its place."""
    up, down = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of a chunk of texts: `begin` and `end` are byte offsets in `data`.

    The words of text i have numbers `first[i]` to `first[i + 1] - 1`, and
    `text` has the text of every word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        solid = ~_SPACE[data]
        fresh = solid.copy()
        fresh[1:] &= ~solid[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        fresh[inner] = solid[inner]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        last[inner - 1] = solid[inner - 1]
        self.begin, self.end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        """64-bit hash of every word."""
        if self._hashes is None:
            self._hashes = run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.begin, self.end, _BASE)
        return self._hashes

    def starts(self, size: int) -> np.ndarray:
        """First word of every run of `size` words within one text."""
        n = max(0, len(self.begin) - size + 1)
        return np.flatnonzero(self.text[:n] == self.text[size - 1 :][:n])

    def runs(self, size: int, base: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words within one text."""
        at = self.starts(size)
        return at, run_hashes(self.hashes, at, at + size, base)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Consecutive row ranges (from, to) with their words, about CHUNK_BYTES of text each."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(column))
        yield row, to, Words(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], lower)
        row = to
