"""Suffix deduplication: remove substrings that occur earlier anywhere in the corpus.

The suffixes of all documents are radix-sorted on their first `depth` bytes only. Spark performs the first pass:
it counts the suffixes per bucket, then shuffles them by bucket. The remaining passes run inside the tasks; see
`suffixes`. An oversized bucket is salted into sub-buckets (the `slice` column) that are sorted separately. The
first occurrences in each sub-bucket are then repartitioned by a longer anchor, and eventually by the whole
window. No task ever holds more than a few buckets' worth of data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import chunk_ranges
from knotwork.llm.corpus import document_texts, materialise, materialise_with_metrics
from knotwork.llm.spans import remove_byte_spans, merge_spans
from knotwork.llm.suffixes import TextSlices, SortedSlices, find_anchor_runs
from knotwork.llm.tasks import map_blocks, map_groups

MIN_REPEAT_BYTES = 100
SUFFIXES_PER_BUCKET = 400_000
NUM_PASSES = 2

# Anchor length at each level, as a fraction of the depth. The last ratio applies to all later levels.
_ANCHOR_LENGTH_RATIOS = (0.25, 0.75, 1.0)
# Number of windows hashed at once, chosen so that their 64-bit arrays fit in the CPU cache.
_HASH_BLOCK_BYTES = 48 << 10


@dataclass(frozen=True)
class _BucketingLevel:
    """One round of partitioning suffixes into buckets."""

    number: int
    depth: int
    n_buckets: int

    def _runs(
        self, block: pa.RecordBatch
    ) -> Iterator[tuple[TextSlices, np.ndarray, np.ndarray, np.ndarray]]:
        anchor_length = ceil(
            self.depth
            * _ANCHOR_LENGTH_RATIOS[min(self.number, len(_ANCHOR_LENGTH_RATIOS) - 1)]
        )
        text_slices = TextSlices.of(block).shortened(_HASH_BLOCK_BYTES, self.depth)
        for start, end in chunk_ranges(
            pc.binary_length(text_slices.texts).to_numpy(), _HASH_BLOCK_BYTES
        ):
            batch = text_slices.take(np.arange(start, end))
            yield batch, *find_anchor_runs(
                batch.texts, self.depth, anchor_length, self.number
            )

    def count(self, block: pa.RecordBatch) -> Iterator[list]:
        runs = [
            (anchors % self.n_buckets, ends - starts)
            for _, starts, ends, anchors in self._runs(block)
        ]
        yield [np.concatenate(column) for column in zip(*runs, strict=True)]

    def deal(
        self, pass_index: int, waves: int, block: pa.RecordBatch
    ) -> Iterator[list]:
        for text_slices, starts, ends, anchors in self._runs(block):
            buckets = anchors % self.n_buckets
            in_pass = buckets % waves == pass_index
            selected = text_slices.cut(starts[in_pass], ends[in_pass], self.depth)
            yield [
                buckets[in_pass],
                anchors[in_pass],
                selected.doc_ids,
                selected.starts,
                selected.texts,
            ]

    def sort(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield repeated spans (`end` is set) and, for a salted bucket, unresolved text slices (`text` is set)."""
        sorted_slices = SortedSlices(
            TextSlices.of(batch), batch["anchor"].to_numpy(), self.depth
        )
        doc_ids, starts, ends = sorted_slices.repeats()
        yield [doc_ids, starts, ends, pa.nulls(len(ends))]
        if batch["slice"][0].is_valid:
            unresolved = sorted_slices.first_windows()
            yield [
                unresolved.doc_ids,
                unresolved.starts,
                pa.nulls(len(unresolved.starts)),
                unresolved.texts,
            ]


def _sort_buckets_in_passes(
    text_slices: DataFrame, level: _BucketingLevel, bucket_suffixes: int, waves: int
) -> Iterator[DataFrame]:
    oversized = materialise(
        map_blocks(text_slices, level.count, "bucket long, n_suffixes long")
        .groupBy("bucket")
        .agg(F.ceil(F.sum("n_suffixes") / bucket_suffixes).alias("n_slices"))
        .filter("n_slices > 2")
    )
    for pass_index in range(waves):
        schema = "bucket long, anchor long, doc_id long, start long, text binary"
        bucketed = map_blocks(
            text_slices, partial(level.deal, pass_index, waves), schema
        ).join(oversized, "bucket", "left")
        salted = bucketed.withColumn(
            "slice",
            F.pmod(F.xxhash64("doc_id", "start", F.lit(level.number)), "n_slices"),
        )
        schema = "doc_id long, start long, end long, text binary"
        yield map_groups(
            salted.drop("n_slices"), ["bucket", "slice"], level.sort, schema
        )


def _find_repeated_spans(
    texts: DataFrame, depth: int, bucket_suffixes: int, waves: int
) -> DataFrame:
    """Return `doc_id`, `start` and `end` of possibly overlapping spans that together cover all repeated windows."""
    text_slices = texts.selectExpr(
        "doc_id", "0L AS start", "CAST(text AS binary)"
    ).filter(f"length(text) >= {depth}")
    suffix_count_expr = F.expr(f"coalesce(sum(length(text) - {depth - 1}), 0)")
    n_suffixes = text_slices.agg(suffix_count_expr).first()[0]
    span_dfs = [
        text_slices.selectExpr("doc_id", "start", "start AS end").filter("false")
    ]
    for level_index in count():
        if not n_suffixes:
            return reduce(DataFrame.union, span_dfs)
        level = _BucketingLevel(level_index, depth, ceil(n_suffixes / bucket_suffixes))
        results = [
            materialise_with_metrics(pass_df, undecided=suffix_count_expr)
            for pass_df in _sort_buckets_in_passes(
                text_slices, level, bucket_suffixes, min(waves, level.n_buckets)
            )
        ]
        level_df = reduce(DataFrame.union, (df for df, _ in results))
        span_dfs.append(level_df.filter("end IS NOT NULL").drop("text"))
        text_slices, n_suffixes = level_df.filter("end IS NULL").drop("end"), sum(
            metrics["undecided"] for _, metrics in results
        )


def remove_repeated_substrings(
    documents: DataFrame,
    depth: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    waves: int = NUM_PASSES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `depth`-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a lower id, or at a lower offset in the same document; substrings never cross
    documents. Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans`, and the `kept`
    bytes. Removing a span can split a multi-byte character, so decode `kept` with `make_valid_utf8`.

    The shuffled text slices are about 3.5 times the size of the input text. The shuffle runs in `waves` passes,
    each of which rescans the texts and frees its shuffle files, so more passes need less disk. Neither `waves` nor
    `bucket_suffixes` affects the result.

    A null text is treated as empty, and a text shorter than `depth` is unchanged. Null and duplicate ids are
    handled as in `corpus.deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = document_texts(documents)
    spans = (
        _find_repeated_spans(texts, depth, bucket_suffixes, waves)
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.collect_list(endpoint)).alias(f"{endpoint}s")
                for endpoint in ("start", "end")
            )
        )
        .select("doc_id", merge_spans("starts", "ends").alias("spans"))
    )
    return texts.join(materialise(spans), "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remove_byte_spans(documents.sparkSession, "text", "spans").alias("kept"),
    )
