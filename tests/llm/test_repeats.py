"""Tests for suffix-based substring deduplication."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm.jobs import repeat_report
from knotwork.llm.repeats import remove_repeated_substrings
from knotwork.llm.suffixes import TextSlices, SortedSlices, find_anchor_runs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)


def expected_removal(texts, depth=100):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if (window := data[start : start + depth]) in seen:
                removal_mask[start : start + depth] = b"\1" * depth
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(data, removal_mask, strict=True)
                if not is_removed
            ),
        )
    return result


def collect_removal(df, **options):
    return collect_by_id(
        remove_repeated_substrings(df, **options), "n_bytes", "spans", "kept"
    )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 24))
def test_suffix_sort_finds_exactly_the_repeated_windows(data, depth):
    parts = st.lists(
        st.sampled_from(["a", "b", "ab" * 6, "abc" * 9, "\0"]),
        min_size=depth,
        max_size=depth + 12,
    )
    texts = data.draw(st.lists(parts.map("".join), min_size=1, max_size=4))
    slices = TextSlices(
        np.arange(len(texts)), np.zeros(len(texts), np.int64), pa.array(texts)
    ).shortened(40, depth)
    starts, ends, anchors = find_anchor_runs(
        slices.texts, depth, data.draw(st.integers(1, depth)), 0
    )
    sorted_slices = SortedSlices(slices.cut(starts, ends, depth), anchors, depth)

    expected = expected_removal(dict(enumerate(texts)), depth)
    removed = {
        (doc_id, offset)
        for doc_id, start, end in zip(*sorted_slices.repeats(), strict=True)
        for offset in range(start, end)
    }
    assert removed == {
        (doc_id, offset)
        for doc_id in expected
        for span in expected[doc_id][1]
        for offset in range(*span.values())
    }

    def get_windows(pieces):
        return [
            piece[start : start + depth]
            for piece in pieces
            for start in range(len(piece) - depth + 1)
        ]

    assert sorted(
        get_windows(sorted_slices.first_windows().texts.to_pylist())
    ) == sorted(set(get_windows(map(str.encode, texts))))


def test_edge_case_documents_match_brute_force(spark):
    assert collect_removal(make_edge_case_documents(spark)) == expected_removal(
        EDGE_CASE_TEXTS
    )


def test_min_match_length_is_exact_and_matches_do_not_cross_documents(spark):
    text = random_text("limit", 200)
    texts = dict(
        enumerate(
            [
                text[:150],
                text[150:400],
                text[100:200],
                f"1{text[:99]}2",
                f"3{text[:100]}4",
                "é" * 51,
            ]
        )
    )
    actual = collect_removal(make_documents(spark, texts))
    assert actual == expected_removal(texts)
    assert [actual[doc_id][2] for doc_id in (2, 4, 5)] == [
        texts[2].encode(),
        b"34",
        "é".encode(),
    ]


def test_splitting_oversized_buckets_preserves_results(spark):
    rng = random.Random(3)
    passage = random_text("passage", 12)
    texts = [passage] * 150 + [
        f"{random_text(n, 3)}{passage[:29]}{random_text(-n, 3)}" for n in range(250)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(20)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    assert collect_removal(
        make_documents(spark, texts), depth=32, bucket_suffixes=150, waves=2
    ) == expected_removal(texts, 32)


def test_empty_and_short_corpora(spark):
    assert collect_removal(make_documents(spark, [])) == {}
    assert collect_removal(make_documents(spark, ["é", "é"])) == dict.fromkeys(
        [0, 1], (2, [], "é".encode())
    )


def test_repeat_report_matches_brute_force(spark, corpus_dir, corpus):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected_removal(corpus).items()
    }
    assert (
        collect_by_id(
            repeat_report(spark, corpus_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
