"""Words and word windows of whole Arrow text columns, computed a column at a time.

A word is a run of characters other than the six ASCII white-space characters. The
functions work on slices of bounded size, so a batch of very long texts never needs
more than a few times its own size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task.
SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` holding about ``limit`` bytes of ``column`` each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def spread(codes: pa.Array) -> np.ndarray:
    return codes.to_numpy(zero_copy_only=False).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word in order: the row it is in and its place in the returned list of distinct words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")
    if not pc.all(real, min_count=0).as_py():
        words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    return row, spread(coded.indices), coded.dictionary


def stable_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task and run."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit values (the finalizer of a splittable generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(row: np.ndarray, word_hash: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` words within a row; returns where each starts and its hash."""
    n = len(row) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = (h + word_hash[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    start = np.flatnonzero(row[:n] == row[size - 1 :])
    return start, mix(h[start])
