"""Ragged arrays: many short sequences stored as one flat array and their boundary offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the public SplitMix64 generator, and its increment, the golden ratio in 64 bits.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total size, excluding their last row, is at most `limit`."""
    chunk_starts = np.flatnonzero(run_starts(lengths_to_bounds(sizes)[:-1] // limit))
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    _, offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each sequence."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slices_to_binary_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from byte ranges, which may overlap."""
    ranges = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(data))
    return to_binary_array(ranges.flatten().to_numpy(), lengths_to_bounds(lengths))
