"""Best-fit packing: fill training sequences with whole documents, splitting only those that are too long."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import to_binary_array, lengths_to_bounds, expand_ranges
from knotwork.llm.bin_completion import MAX_SEARCH_STEPS, complete_bins
from knotwork.llm.corpus import (
    document_texts,
    hint_shuffle_hash,
    materialise_with_count,
)
from knotwork.llm.tasks import map_blocks, map_groups
from knotwork.llm.tokens import (
    ENCODED_BLOCK_BYTES,
    END_ID,
    get_cached_encoder,
    broadcast_tokenizer,
)

CAPACITY = 1024
SHARD_PIECES = 100_000


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    `tokenizer_path` points to a `tokenizer.json`. Returns `doc_id`, `piece` (zero-based), `start` (the token offset
    in the document), `length`, and `ids` as little-endian 32-bit integers. Every piece of a document except the
    first has exactly `capacity` tokens.

    A null or empty text encodes to just `end_id`. Null and duplicate ids are handled as in
    `corpus.deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_block(block: pa.RecordBatch) -> Iterator[list]:
        token_ids, bounds = get_cached_encoder(
            tokenizer_broadcast.value
        ).encode_documents(block["text"], end_id)
        counts = -(-np.diff(bounds) // capacity)
        rows = np.repeat(np.arange(len(block)), counts)
        piece_indices = expand_ranges(np.zeros_like(counts), counts)
        offsets = np.append(
            0, bounds[rows + 1] - (counts[rows] - 1 - piece_indices) * capacity
        )
        yield [
            block["doc_id"].take(rows),
            piece_indices,
            offsets[:-1] - bounds[rows],
            np.diff(offsets),
            to_binary_array(token_ids, offsets),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        document_texts(documents),
        tokenize_block,
        schema,
        block_bytes=ENCODED_BLOCK_BYTES,
    )


def _pack_shard(capacity: int, steps: int, shard: pa.RecordBatch) -> Iterator[list]:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = complete_bins(shard["length"].to_pylist(), capacity, steps)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = [len(items) for items in bins]
    bin_indices = np.repeat(np.arange(len(bins)), counts)
    slot_bounds = lengths_to_bounds(slot_lengths)
    offsets = slot_bounds[:-1] - slot_bounds[lengths_to_bounds(counts)[bin_indices]]
    length_order = np.argsort(slot_lengths, kind="stable")
    base_sequence_id = shard["shard"][0].as_py() << 32
    yield [
        shard["doc_id"],
        shard["piece"],
        base_sequence_id + bin_indices[length_order],
        offsets[length_order],
    ]


def assign_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    shard_pieces: int = SHARD_PIECES,
    steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the pieces from `tokenize_and_split`, preserving their other columns.

    Piece lengths are hash-partitioned into shards of about `shard_pieces` rows, each a representative sample of
    the input. Every shard is packed by bin completion with a search budget of `steps`. Pieces of equal length are
    assigned in id order, so the result is deterministic. The job fails if a piece's length is null, 0 or greater
    than `capacity`, for example because it was split for longer sequences.
    """
    pieces, n_pieces = materialise_with_count(pieces.drop("sequence_id", "offset"))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), max(ceil(n_pieces / shard_pieces), 1))
    lengths = pieces.select("doc_id", "piece", "length", shard.alias("shard"))
    schema = "doc_id long, piece int, sequence_id long, offset long"
    assignments = map_groups(
        lengths, ["shard"], partial(_pack_shard, capacity, steps), schema
    )
    return pieces.join(hint_shuffle_hash(assignments), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and its pieces' `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", token_ids, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )
