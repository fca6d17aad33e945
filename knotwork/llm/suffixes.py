"""Task-local steps of suffix deduplication: slicing texts and radix-sorting suffixes.

A window is the first `depth` bytes of a suffix. Its anchor (minimizer) is the lowest hash among its substrings of
a fixed shorter length. Equal windows have equal anchors, and adjacent windows usually do, so a run of windows with
the same anchor can be shuffled as a single text slice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    sliding_uint64,
    slices_to_binary_array,
    flatten,
    mix64,
    sequence_indices,
    run_starts,
    expand_ranges,
)


@dataclass(frozen=True)
class TextSlices:
    """Slices of documents. Each slice represents all the windows it fully contains, and contains at least one."""

    doc_ids: np.ndarray
    starts: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TextSlices:
        return cls(batch["doc_id"].to_numpy(), batch["start"].to_numpy(), batch["text"])

    def take(self, indices: np.ndarray) -> TextSlices:
        return TextSlices(
            self.doc_ids[indices], self.starts[indices], self.texts.take(indices)
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray, depth: int) -> TextSlices:
        """Return one slice per range of windows, given as offsets into the concatenated texts."""
        data, bounds = flatten(self.texts)
        rows = sequence_indices(bounds, starts)
        doc_offsets = self.starts[rows] + starts - bounds[rows]
        return TextSlices(
            self.doc_ids[rows],
            doc_offsets,
            slices_to_binary_array(data, starts, ends - starts + depth - 1),
        )

    def shortened(self, max_windows: int, depth: int) -> TextSlices:
        """Split the slices so that each has at most `max_windows` windows, preserving all windows."""
        bounds = flatten(self.texts)[1]
        ends = bounds[1:] - depth + 1
        counts = -((bounds[:-1] - ends) // max_windows)
        starts = np.repeat(bounds[:-1], counts) + max_windows * expand_ranges(
            np.zeros_like(counts), counts
        )
        return self.cut(
            starts, np.minimum(starts + max_windows, np.repeat(ends, counts)), depth
        )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of `width` values by repeatedly doubling the range that each result covers."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashed = left * GOLDEN_GAMMA
    hashed ^= hashed >> 32
    hashed += right
    return hashed


def find_anchor_runs(
    texts: pa.Array, depth: int, anchor_length: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and anchor of each run of windows that share an anchor in the concatenated texts."""
    data, bounds = flatten(texts)
    byte_hashes = mix64(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1))
    anchors = _rolling_reduce(
        _rolling_reduce(byte_hashes.take(data), anchor_length, _hash_pair),
        depth - anchor_length + 1,
        np.minimum,
    )
    text_ends = bounds[1:] - depth + 1
    is_boundary = np.append(run_starts(anchors), True)
    is_boundary[bounds[:-1]] = is_boundary[text_ends] = True
    run_bounds = np.flatnonzero(is_boundary)
    within_text = run_bounds[:-1] < text_ends[sequence_indices(bounds, run_bounds[:-1])]
    starts = run_bounds[:-1][within_text]
    return starts, run_bounds[1:][within_text], mix64(anchors[starts]).view(np.int64)


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first `depth` bytes match a suffix at a lower offset in the same group.

    Uses a most-significant-digit radix sort. Each pass sorts all unresolved groups by their next digit, which has
    as many bytes as fit in a 64-bit key alongside the group id. Singleton groups are dropped and bytes beyond
    `depth` are ignored, so the remaining groups are exactly the repeated windows.
    """
    digits = sliding_uint64(data, ">")
    groups = groups.astype(np.uint64)
    offset = 0
    while offset < depth and len(suffixes):
        digit_bytes = min(depth - offset, (63 - int(groups.max()).bit_length()) // 8)
        keys = (
            groups << 8 * digit_bytes
            | digits[suffixes + offset] >> 64 - 8 * digit_bytes
        )
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[order]
        is_group_start = run_starts(keys)
        unresolved = _non_singleton_mask(is_group_start)
        suffixes = suffixes[unresolved]
        groups = np.cumsum(is_group_start[unresolved], dtype=np.uint64)
        offset += digit_bytes
    first_occurrences = np.minimum.reduceat(
        suffixes, np.flatnonzero(run_starts(groups))
    )
    return suffixes[suffixes != first_occurrences[groups.astype(np.int64) - 1]]


def _may_have_internal_repeats(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the slices that may contain two equal windows.

    In a short slice, every window contains the first eight bytes of the last window, so two windows can only be
    equal if those bytes occur again.
    """
    may_repeat = n_windows + 7 > depth
    short_rows = np.flatnonzero(~may_repeat)
    digits = sliding_uint64(data, "<")
    shifts = n_windows[short_rows] - 1
    last_windows = starts[short_rows] + shifts
    matches = np.flatnonzero(
        digits[expand_ranges(last_windows + 1, shifts)]
        == np.repeat(digits[last_windows], shifts)
    )
    may_repeat[short_rows[sequence_indices(lengths_to_bounds(shifts), matches)]] = True
    return may_repeat


class SortedSlices:
    """Classifies the windows in a set of text slices as first occurrences or repeats within that set.

    The anchor is the leading digit of the sort. Two kinds of slice need no further sorting: a duplicate of an
    earlier slice is repeated in full, and a slice with a unique anchor can only repeat its own windows.
    """

    def __init__(self, text_slices: TextSlices, anchors: np.ndarray, depth: int):
        order = np.lexsort((text_slices.starts, text_slices.doc_ids, anchors))
        self._pieces = text_slices.take(order)
        self._depth = depth
        data, self._bounds = flatten(self._pieces.texts)
        starts = self._bounds[:-1]
        n_windows = np.diff(self._bounds) - depth + 1
        codes = self._pieces.texts.dictionary_encode().indices.to_numpy()
        is_original = run_starts(np.maximum.accumulate(codes))
        self._copies = starts[~is_original], (starts + n_windows)[~is_original]
        self._originals = starts, n_windows = (
            starts[is_original],
            n_windows[is_original],
        )

        is_group_start = run_starts(anchors[order][is_original])
        unresolved = _non_singleton_mask(is_group_start) | _may_have_internal_repeats(
            data, starts, n_windows, depth
        )
        suffixes = expand_ranges(starts[unresolved], n_windows[unresolved])
        groups = np.repeat(np.cumsum(is_group_start)[unresolved], n_windows[unresolved])
        self._repeated = find_duplicate_suffixes(data, suffixes, groups, depth)

    def _ranges(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted window offsets into contiguous ranges that do not cross slice boundaries."""
        is_range_start = run_starts(
            windows + sequence_indices(self._bounds, windows) - np.arange(len(windows))
        )
        return windows[is_range_start], windows[np.roll(is_range_start, -1)] + 1

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document id, start and end of the byte spans covered by repeated windows. Spans may overlap."""
        starts, ends = map(
            np.concatenate,
            zip(self._copies, self._ranges(np.sort(self._repeated)), strict=True),
        )
        rows = sequence_indices(self._bounds, starts)
        shift = self._pieces.starts[rows] - self._bounds[rows]
        return (
            self._pieces.doc_ids[rows],
            starts + shift,
            ends + shift + self._depth - 1,
        )

    def first_windows(self) -> TextSlices:
        windows = expand_ranges(*self._originals)
        return self._pieces.cut(
            *self._ranges(windows[~np.isin(windows, self._repeated)]), self._depth
        )
