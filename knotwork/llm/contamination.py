"""Benchmark decontamination: find passages from test items in training documents, and remove them.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is an n-gram
of `window` consecutive words of an item, or the whole item if it is shorter. The windows are broadcast as a hash
set, the documents are scanned without a shuffle, and each hash match is verified against the window's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import sequence_indices, chunk_ranges, expand_ranges, true_runs
from knotwork.llm.corpus import (
    document_texts,
    deduplicate_by_id,
    materialise,
    materialise_with_metrics,
    with_findings,
    with_text,
)
from knotwork.llm.spans import remove_byte_spans, total_span_length, merge_spans
from knotwork.llm.tasks import BLOCK_BYTES, map_blocks, configure_arrow_batches
from knotwork.llm.words import TokenizedTexts, window_hashes, build_translation_table
from knotwork.operators.keyed import add_running_totals

WINDOW_SIZE = 10
# Bytes of item text per shard. The resulting broadcast is about fifteen times as large.
SHARD_BYTES = 8 << 20

_WORD_RULE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_SPAN_COLUMNS = ["first_words", "end_words", "first_bytes", "end_bytes"]


class WindowSet:
    """The distinct benchmark windows of one size, sorted by hash, with the items that contain each."""

    def __init__(
        self, items: TokenizedTexts, item_ids: pa.Array, starts: np.ndarray, size: int
    ):
        occurrences = {
            "hash": window_hashes(items.hashes, size)[starts],
            "text": items.window_texts(starts, size),
            "item": item_ids.take(sequence_indices(items.bounds, starts)),
        }
        windows = (
            pa.table(occurrences)
            .group_by(["hash", "text"])
            .aggregate([("item", "distinct")])
            .sort_by("hash")
        )
        self.size = size
        self.hashes = windows["hash"].to_numpy()
        self.texts = windows["text"].combine_chunks()
        self.items = windows["item_distinct"].combine_chunks()
        # A prefilter on the leading hash bits rejects at least 15 in 16 non-matching windows before the binary search.
        self._shift = 60 - len(self.hashes).bit_length()
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of every match."""
        hashes = window_hashes(words.hashes, self.size)
        starts = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        low, high = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_indices = np.repeat(starts, high - low), expand_ranges(
            low, high - low
        )
        within_text = (
            starts + self.size
            <= words.bounds[sequence_indices(words.bounds, starts) + 1]
        )
        text_matches = pc.equal(
            words.window_texts(starts, self.size), self.texts.take(window_indices)
        )
        verified = within_text & text_matches.to_numpy(zero_copy_only=False)
        return starts[verified], window_indices[verified]


def _build_window_sets(items: pa.Table, window: int) -> list[WindowSet]:
    words = TokenizedTexts(items["text"].to_pylist(), _WORD_RULE)
    item_ids = items["item_id"].combine_chunks()
    word_counts = np.diff(words.bounds)
    sizes = np.minimum(word_counts, window)
    return [
        WindowSet(
            words,
            item_ids,
            expand_ranges(
                words.bounds[:-1][sizes == size], word_counts[sizes == size] - size + 1
            ),
            size,
        )
        for size in np.unique(sizes[sizes > 0]).tolist()
    ]


def _broadcast_shards(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the window sets of one or more shards, each with at most `shard_bytes` excluding its last item."""
    items = (
        benchmark.filter("text != ''")
        .selectExpr("CAST(item_id AS string)", "CAST(text AS binary)")
        .distinct()
    )
    items_with_totals = add_running_totals(
        items, [], ["item_id", "text"], bytes_through=F.length("text")
    )
    sharded = items_with_totals.withColumn(
        "shard", F.expr(f"(bytes_through - length(text)) DIV {shard_bytes}")
    )
    sharded, metrics = materialise_with_metrics(sharded, shards=F.collect_set("shard"))
    for shard in metrics["shards"] or [0]:
        shard_items = (
            sharded.filter(F.col("shard") == shard).select("item_id", "text").toArrow()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _build_window_sets(shard_items, window)
        )


def _hit_span_bounds(
    words: TokenizedTexts, row: int, hit_mask: np.ndarray
) -> list[np.ndarray]:
    """Compute `_SPAN_COLUMNS` for one text. A byte span extends to the next word, or to the end of the text."""
    row_slice = slice(words.bounds[row], words.bounds[row + 1])
    word_starts = (
        np.append(words.starts[row_slice], words.text_starts[row + 1] - 1)
        - words.text_starts[row]
    )
    starts, ends = true_runs(hit_mask[row_slice])
    return [starts, ends, word_starts[starts], word_starts[ends]]


def _scan_block(window_sets: Broadcast, block: pa.RecordBatch) -> Iterator[list]:
    words = TokenizedTexts(block["text"].to_pylist(), _WORD_RULE)
    hit_mask = np.zeros(len(words.starts), bool)
    items_by_row: dict[int, set[str]] = {}
    for window_set in window_sets.value:
        starts, window_indices = window_set.find(words)
        for offset in range(window_set.size):
            hit_mask[starts + offset] = True
        rows, split_indices = np.unique(
            sequence_indices(words.bounds, starts), return_index=True
        )
        for row, matches in zip(
            rows.tolist(), np.split(window_indices, split_indices)[1:], strict=True
        ):
            items_by_row.setdefault(row, set()).update(
                window_set.items.take(np.unique(matches)).flatten().unique().to_pylist()
            )
    empty_result = [[]] * (1 + len(_SPAN_COLUMNS))
    results = [
        (
            [list(items_by_row[row]), *_hit_span_bounds(words, row, hit_mask)]
            if row in items_by_row
            else empty_result
        )
        for row in range(len(block))
    ]
    yield [
        block["doc_id"],
        np.diff(words.bounds),
        *map(list, zip(*results, strict=True)),
    ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Check every document for n-gram overlap with the items (`item_id`, `text`) of `benchmark`.

    Returns one row per document: `doc_id`, `n_words`, `n_hit` (words inside any occurrence of a window),
    `item_ids` (as sorted strings) and `spans` of UTF-8 bytes. A benchmark larger than `shard_bytes` is
    broadcast in shards, with one scan per shard, and gives the same result.

    A null text has no words, and an item without words matches nothing. An item with a null id causes hits but is
    not listed; items that share an id are listed once. Null and duplicate document ids are handled as in
    `corpus.deduplicate_by_id`. Other columns are ignored. With an empty benchmark all documents are clean.
    """
    texts = document_texts(documents).selectExpr("doc_id", "CAST(text AS binary)")
    schema = "doc_id long, n_words long, item_ids array<string>, " + ", ".join(
        f"{name} array<long>" for name in _SPAN_COLUMNS
    )
    shards = _broadcast_shards(benchmark, window, shard_bytes)
    scans = [
        map_blocks(texts, partial(_scan_block, window_sets), schema)
        for window_sets in shards
    ]
    aggregations = [
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in ["item_ids", *_SPAN_COLUMNS]
    ]
    return (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "n_words")
        .agg(*aggregations)
        .select(
            "doc_id",
            "n_words",
            total_span_length(merge_spans("first_words", "end_words")).alias("n_hit"),
            F.array_distinct("item_ids").alias("item_ids"),
            merge_spans("first_bytes", "end_bytes").alias("spans"),
        )
    )


def _is_clean(window_sets: Broadcast) -> Column:
    def check_block(texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts.to_pylist(), _WORD_RULE)
        is_clean = np.ones(len(texts), bool)
        for window_set in window_sets.value:
            is_clean[sequence_indices(words.bounds, window_set.find(words)[0])] = False
        return is_clean

    def check_batch(texts: pa.Array) -> pa.Array:
        blocks = chunk_ranges(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        return pa.array(
            np.concatenate([check_block(texts[start:end]) for start, end in blocks])
        )

    return F.arrow_udf(check_batch, "boolean")(F.expr("binary(coalesce(text, ''))"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the documents, with all columns, that `find_contamination` would report as clean. No text is shuffled."""
    configure_arrow_batches(documents.sparkSession)
    shards = _broadcast_shards(benchmark, window, shard_bytes)
    clean_documents = deduplicate_by_id(documents).filter(_is_clean(next(shards)))
    for window_sets in shards:
        # Materialise between filters so that a worker does not hold two shards in memory at once.
        clean_documents = materialise(clean_documents).filter(_is_clean(window_sets))
    return clean_documents


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from the texts, keeping all documents and columns."""
    hits = (
        find_contamination(documents, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc_id", "spans")
    )
    annotated, findings_column = with_findings(documents, hits)
    clean_text = remove_byte_spans(
        documents.sparkSession, "text", f"{findings_column}.spans"
    )
    return with_text(annotated, clean_text.cast("string")).drop(findings_column)
