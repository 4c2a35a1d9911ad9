"""Words of Arrow string columns as NumPy arrays, for tasks that read whole texts.

A word is a run of bytes other than space and tab to carriage return.  All
functions take one Arrow column of a record batch and touch its UTF-8 bytes
without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Masks of the first n bytes of a little-endian 64-bit word.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """``data[start[i]:end[i]]`` is word ``i``; row ``r`` has words ``first[r]`` up to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and the offset of each row; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = False) -> Words:
    """All words of all rows; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    data = LOWER[data] if lower else data
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_hashes(w: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    left = w.end - w.start
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([w.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(w.data) + 1,), "<u8", padded.data, strides=(1,))
    live, at = np.arange(len(h)), w.start
    while len(live):
        h[live] = mix(h[live] ^ (lanes[at] & _FIRST[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return h


def window_hashes(h: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive values of ``h`` (across rows too; callers pick theirs)."""
    n = max(0, len(h) - size + 1)
    out = np.full(n, np.uint64(seed + size))
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + h[k:k + n]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that one piece holds about ``most_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        cuts = np.flatnonzero(np.diff(offsets[:-1] // most_bytes)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(lo, hi - lo)


_BASES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def span_hashes(h: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the sequences ``h[begin:end]``, from running sums; equal sequences agree."""
    out = []
    for base in _BASES:
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(h), base)]))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(h), np.uint64(pow(int(base), -1, 1 << 64)))]))
        total = np.concatenate([[np.uint64(0)], np.cumsum(h * powers[:-1])])
        out.append(mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64)))
    return out[0], out[1]
