"""Word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    expand_ranges,
    true_runs,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separator bytes to spaces."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


class TokenizedTexts:
    """Words of a batch of UTF-8 texts, indexed consecutively. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = np.frombuffer(
            b" ".join(texts).translate(translation_table), np.uint8
        )
        self.text_starts = lengths_to_bounds(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self.starts, ends = true_runs(self.data != _SPACE)
        self.lengths = ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, computed by summing the hashes of its eight-byte lanes."""
        n_lanes = (self.lengths + 7) >> 3
        offsets = 8 * expand_ranges(np.zeros_like(n_lanes), n_lanes)
        remaining = np.repeat(self.lengths, n_lanes) - offsets
        lanes = (
            sliding_uint64(self.data, "<")[np.repeat(self.starts, n_lanes) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(mix64(mix64(lanes) + remaining.view(np.uint64)))
        return np.diff(prefix_sums[np.cumsum(n_lanes) - 1], prepend=np.uint64(0))

    @cached_property
    def _texts(self) -> pa.Array:
        return to_binary_array(
            self.data[self.data != _SPACE], lengths_to_bounds(self.lengths)
        )

    def window_texts(self, start_indices: np.ndarray, size: int) -> pa.Array:
        """Return the window of `size` words at each of `start_indices`, joined by single spaces."""
        words = self._texts.take((start_indices[:, None] + np.arange(size)).ravel())
        windows = pa.LargeListArray.from_arrays(
            np.arange(len(start_indices) + 1) * size, words
        )
        return pc.binary_join(windows, pa.scalar(b" ", words.type))


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete sliding window of `size` words."""
    n_windows = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes ^= hashes >> 29
        hashes += word_hashes[offset : offset + n_windows]
        hashes *= GOLDEN_GAMMA
    return hashes
