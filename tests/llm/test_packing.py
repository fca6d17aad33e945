"""Tests for the bin completion algorithm and sequence packing."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm.bin_completion import best_fit_decreasing, complete_bins, is_dominated
from knotwork.llm.jobs import BYTE_TOKENIZER, packing_plan
from knotwork.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
)
from knotwork.llm.tokens import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.llm.test_tokens import expected_token_ids


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(item_mask):
        """Return the minimum (bin count, last bin load) for the items in the bitmask."""
        candidates = []
        for item in (item for item in range(len(lengths)) if item_mask >> item & 1):
            bin_count, load = solve(item_mask ^ 1 << item)
            load += lengths[item]
            candidates.append(
                (bin_count, load)
                if load <= capacity
                else (bin_count + 1, lengths[item])
            )
        return min(candidates, default=(0, capacity))

    return solve((1 << len(lengths)) - 1)[0]


def expected_pieces(texts, capacity=1024):
    pieces = {}
    for doc_id, ids in expected_token_ids(BYTE_TOKENIZER, texts).items():
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            pieces[doc_id, piece_index] = start, end - start, ids[start:end].tobytes()
    return pieces


def validate_sequences(rows, capacity=1024):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row["length"] for row in pieces), initial=0)
        assert offsets == [row["offset"] for row in pieces]
        assert total <= capacity
    return sequences


@settings(deadline=None, max_examples=400)
@given(st.randoms(use_true_random=True), st.integers(1, 60), st.integers(0, 12))
def test_bin_completion_is_optimal_given_enough_steps(rng, capacity, count):
    low, high = rng.choice([(1, capacity), (capacity // 5 + 1, capacity // 2 + 1)])
    lengths = rng.choices(
        [rng.randint(low, high) for _ in range(rng.randint(1, 12))], k=count
    )
    bins = complete_bins(lengths, capacity, steps=10**6)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert all(sum(items) <= capacity for items in bins)
    assert len(bins) == optimal_bin_count(lengths, capacity)


def test_bin_completion_beats_best_fit_and_falls_back_with_zero_steps():
    rng = random.Random(5)
    lengths = [rng.randint(200, 520) for _ in range(5000)]
    best_fit_bins = best_fit_decreasing(lengths, 1024)
    assert complete_bins(lengths, 1024, steps=0) == best_fit_bins
    assert len(complete_bins(lengths, 1024)) < len(best_fit_bins)


@pytest.mark.parametrize("length", [65, 0, None])
def test_rejects_invalid_item_length(length):
    with pytest.raises(ValueError, match="capacity of 64"):
        complete_bins([length, 3], 64)


def test_dominance():
    counts = [0, 0, 1, 1, 0, 1, 0, 0, 0]
    assert is_dominated((3, 2), 0, counts)
    assert is_dominated((5,), 2, counts)
    assert is_dominated((5, 2), 1, counts)
    assert not is_dominated((5, 2), 0, counts)


def test_edge_case_documents_round_trip_across_shards(spark):
    pieces_df = tokenize_and_split(
        make_edge_case_documents(spark), get_tokenizer_path(BYTE_TOKENIZER), capacity=64
    )
    packed_df = assign_sequences(
        pieces_df.selectExpr("*", "0 AS shard", "0 AS offset"),
        capacity=64,
        shard_pieces=500,
    )
    rows = packed_df.toArrow().to_pylist()
    actual = {
        (row["doc_id"], row["piece"]): (row["start"], row["length"], row["ids"])
        for row in rows
    }
    assert (len(rows), actual) == (len(actual), expected_pieces(EDGE_CASE_TEXTS, 64))
    expected = {
        sequence_id: (
            b"".join(row["ids"] for row in pieces),
            [row["doc_id"] for row in pieces],
        )
        for sequence_id, pieces in validate_sequences(rows, 64).items()
    }
    assert collect_by_id(assemble_sequences(packed_df), "ids", "doc_ids") == expected


def test_empty_table_returns_no_rows(spark):
    assert (
        assign_sequences(
            tokenize_and_split(
                make_documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
            )
        ).count()
        == 0
    )


def test_packing_plan_packs_every_piece_at_least_as_well_as_best_fit(
    spark, corpus_dir, corpus
):
    rows = packing_plan(spark, corpus_dir).toArrow().to_pylist()
    expected = expected_pieces(corpus)
    actual = sorted(
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"])
        for row in rows
    )
    assert actual == sorted(
        (*key, start, length, zlib.crc32(ids))
        for key, (start, length, ids) in expected.items()
    )
    assert len(validate_sequences(rows)) <= len(
        best_fit_decreasing([row["length"] for row in rows], 1024)
    )
