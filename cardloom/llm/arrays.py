"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the usual multiplier for spreading bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Fold unsigned 64-bit ``values`` into running ``hashes``."""
    mixed = values ^ hashes
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of places that are equal in all ``keys``."""
    edges = np.zeros(len(keys[0]) + 1, bool)
    edges[0] = edges[-1] = True
    for key in keys:
        edges[1:-1] |= key[1:] != key[:-1]
    bounds = np.flatnonzero(edges)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, one after the other."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in portions of about ``limit`` in total size. An item is never cut."""
    for start, length in zip(*find_runs((np.cumsum(sizes) - sizes) // limit)):
        yield slice(int(start), int(start + length))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The boundaries of consecutive items of these lengths, from 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut at ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
