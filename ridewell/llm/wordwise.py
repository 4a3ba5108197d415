"""Words of whole Arrow text columns, as positions and 64-bit hashes.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
The functions work on a batch's text buffer at once, so no Python object is made
for a word.  Hashes are polynomial in random byte values, modulo 2**64, followed
by a mixing step; equal words or word sequences have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = {1: (np.ones(1, np.uint64), np.ones(1, np.uint64))}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    size = 1 << max(n, 1).bit_length()
    if size not in _powers:
        both = []
        for base in (BASE, pow(BASE, -1, 2**64)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            both.append(np.multiply.accumulate(values))
        _powers.clear()
        _powers[size] = (both[0], both[1])
    forward, inverse = _powers[size]
    return forward[:n], inverse[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start:end]``; equal contents give equal hashes."""
    forward, inverse = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of the rows of a slice: row ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``k`` words that lie in one row, and each row's bounds among them."""
        counts = np.maximum(np.diff(self.bounds) - k + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        return ranges_hash(self.hashes, first, first + k), bounds


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each row; ``lower`` folds A-Z first."""
    data, offsets = buffer(texts)
    if lower:
        data = LOWER[data]
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), ranges_hash(BYTE_VALUES[data], starts, ends))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's ``column`` holds at most ``size`` bytes or list elements, or one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        total = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(int(np.searchsorted(total, done + size, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
