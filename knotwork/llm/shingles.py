"""Word shingling: exact shingle sets, shingle hashes and MinHash signatures."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, pairwise
from math import sqrt

import numpy as np
import pyarrow as pa

from knotwork.llm.arrays import lengths_to_bounds, mix64, run_starts
from knotwork.llm.words import TokenizedTexts, window_hashes, build_translation_table

_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")
# Number of standard errors by which the estimated Jaccard similarity may fall below the threshold.
_LENIENCY = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    With the default bands, the false negative probability is about 1.5 in a million for a pair exactly at the
    threshold, and about 2 in a billion for a pair at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_rows: int = 5

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. A text with too few words is a single shingle; one without words has none."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's shingle set as distinct 64-bit hashes."""
        words = TokenizedTexts(texts, _WORD_TRANSLATION_TABLE)
        shingle_size = self.shingle_words
        hashes = window_hashes(words.hashes, shingle_size)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if 0 < end - start < shingle_size:
                shingle_sets.append(window_hashes(words.hashes[start:end], end - start))
            else:
                sorted_hashes = np.sort(
                    hashes[start : max(start, end - shingle_size + 1)]
                )
                shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return shingle_sets

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return 16 bits of each set's minimum under each multiply-add hash function. Sets must be non-empty."""
        n_hashes = self.bands * self.band_rows
        multipliers, increments = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(n_hashes, 2)
            .T
        )
        values = mix64(np.concatenate(shingle_sets)).astype(np.uint32)
        starts = lengths_to_bounds([len(shingles) for shingles in shingle_sets])[:-1]
        minima = np.empty((n_hashes, len(shingle_sets)), np.uint32)
        hashed = np.empty_like(values)
        for row, multiplier, increment in zip(
            minima, multipliers | 1, increments, strict=True
        ):
            np.multiply(values, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=row)
        return mix64(minima.T.astype(np.uint64)).astype("<u2")

    def sketch(self, block: pa.RecordBatch) -> Iterator[list]:
        """Yield each document's id, shingle count, lower-cased text digest and signature (null without shingles)."""
        texts = block["text"].to_pylist()
        shingle_sets = self.hashed_shingles(texts)
        non_empty = [shingles for shingles in shingle_sets if len(shingles)]
        signatures = iter(self.signatures(non_empty) if non_empty else ())
        yield [
            block["id"],
            [len(shingles) for shingles in shingle_sets],
            [sha256(text.lower()).digest() for text in texts],
            [
                next(signatures).tobytes() if len(shingles) else None
                for shingles in shingle_sets
            ],
        ]

    def may_be_similar(
        self, left: Sequence[bytes], right: Sequence[bytes]
    ) -> np.ndarray:
        """Return a boolean matrix of the signature pairs that match in enough positions to be candidates."""
        left_signatures, right_signatures = (
            np.frombuffer(b"".join(side), "<u2").reshape(len(side), -1)
            for side in (left, right)
        )
        threshold = self.percent / 100
        n_hashes = left_signatures.shape[1]
        min_matches = threshold * n_hashes - _LENIENCY * sqrt(
            threshold * (1 - threshold) * n_hashes
        )
        return np.array(
            [
                (signature == right_signatures).sum(axis=1) >= min_matches
                for signature in left_signatures
            ]
        )

    def are_similar(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the text pairs whose exact Jaccard similarity meets the threshold.

        Every text must contain at least one word.
        """
        shingle_ids = defaultdict(count().__next__)
        id_sets = {
            text: np.fromiter(
                map(shingle_ids.__getitem__, self.shingles(text)), np.intp
            )
            for text in {*left, *right}
        }
        right_ids = np.concatenate([id_sets[text] for text in right])
        right_sizes = np.array([len(id_sets[text]) for text in right])
        right_starts = lengths_to_bounds(right_sizes)[:-1]
        in_left = np.zeros(len(shingle_ids), np.int64)
        matrix = np.empty((len(left), len(right)), bool)
        for row, left_ids in zip(matrix, map(id_sets.get, left), strict=True):
            in_left[left_ids] = 1
            intersection_sizes = np.add.reduceat(in_left[right_ids], right_starts)
            in_left[left_ids] = 0
            row[:] = 100 * intersection_sizes >= self.percent * (
                len(left_ids) + right_sizes - intersection_sizes
            )
        return matrix
