"""Language identification using naive Bayes over the byte trigrams of lowercased words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import lengths_to_bounds
from knotwork.llm.tasks import map_blocks
from knotwork.llm.words import build_translation_table
from knotwork.operators.keyed import get_top_n_per_key

# The ISO 639 code for an undetermined language.
UNKNOWN_LANGUAGE = "und"
SAMPLE_ROWS = 2000
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Expected fraction of trigrams that are not language-specific, such as names, loanwords and noise.
_SMOOTHING = 0.05
_LETTER_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


def hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the offsets that delimit each text."""
    lowercased = [text.decode(errors="ignore").lower().encode() for text in texts]
    data = np.frombuffer(
        b" ".join([b"", *lowercased, b""]).translate(_LETTER_TRANSLATION_TABLE),
        np.uint8,
    ).astype(np.uint32)
    centres = np.flatnonzero(data[1:-1] != ord(" "))
    # 32-bit Fibonacci (golden ratio multiplicative) hashing.
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    return buckets[centres].astype(np.intp), np.searchsorted(
        centres, lengths_to_bounds([len(text) + 1 for text in lowercased])
    )


@dataclass(frozen=True)
class TrigramModel:
    """`weights[i, bucket]` is the log-likelihood ratio of a trigram in `languages[i]` versus random bytes."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language score matrix, with `UNKNOWN_LANGUAGE` last, and each text's trigram count."""
        buckets, bounds = hash_trigrams(texts)
        counts = np.diff(bounds)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for column, weights in zip(scores.T, self.weights):
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
            column[counts > 0] = (
                np.add.reduceat(
                    weights.take(buckets), bounds[:-1][counts > 0], dtype=float
                )
                / 3
            )
        return scores, counts


def _count_trigrams(block: pa.RecordBatch) -> Iterator[list]:
    buckets, bounds = hash_trigrams(block["text"].to_pylist())
    yield np.unique(
        np.repeat(block["language"].to_numpy(), np.diff(bounds)) * _NUM_BUCKETS
        + buckets,
        return_counts=True,
    )


def fit_trigram_model(
    examples: DataFrame,
    label_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    max_languages: int = MAX_LANGUAGES,
) -> TrigramModel:
    """Fit the `max_languages` most frequent labels, each on at most `sample_rows` rows sampled by `doc_id` hash.

    Rows without a label or text are excluded from training. If none remain, the model cannot identify any language.
    """
    labelled = examples.select(
        F.lower(F.trim(F.col(label_col).cast("string"))).alias("label"),
        F.col("text").cast("binary"),
        (F.pmod(F.xxhash64("doc_id"), 1 << 52) / (1 << 52)).alias("draw"),
    ).filter(~F.col("label").isin("", UNKNOWN_LANGUAGE))
    totals = (
        labelled.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_languages)
    )
    languages = [name for name, _ in totals]
    label_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("label")) - 1
    )
    sample_rate = F.get(
        F.lit([2 * sample_rows / total for _, total in totals]).cast("array<double>"),
        label_index.cast("int"),
    )
    candidates = (
        labelled.filter(F.col("draw") < sample_rate)
        .filter("length(text) > 0")
        .withColumn("language", label_index)
    )
    sample = get_top_n_per_key(
        candidates, "language", ["draw", "text"], sample_rows
    ).select("language", "text")

    sparse_counts = (
        map_blocks(sample, _count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TrigramModel(
        tuple(languages),
        np.log((1 - _SMOOTHING) * _NUM_BUCKETS * probs + _SMOOTHING).astype(np.float32),
    )
