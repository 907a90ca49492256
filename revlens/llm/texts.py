"""Text columns as Arrow arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task holds in decoded form at a time.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order, nulls as empty ones, in lists of about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield [text or "" for text in texts.slice(first, last - first).to_pylist()]


_BASE = 0x5851F42D4C957F2D


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, equal for equal runs wherever they stand."""
    powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE)[:-1])])
    return (sums[end] - sums[start]) * powers(pow(_BASE, -1, 1 << 64))[start]
