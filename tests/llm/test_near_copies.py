"""Tests for MinHash near-deduplication."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from knotwork.llm import crowds, linking
from knotwork.llm.jobs import near_copy_groups
from knotwork.llm.linking import Groups
from knotwork.llm.near_copies import drop_near_copies, find_near_copies
from knotwork.llm.shingles import MinHash
from knotwork.llm.stars import connected_components
from knotwork.session import create_literal_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
)


def expected_component_ids(ids, edges):
    parents = {vertex: vertex for vertex in ids}

    def find_root(vertex):
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {vertex: find_root(vertex) for vertex in ids}


def expected_groups(texts):
    def make_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        } - {b""}

    def meets_jaccard_threshold(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared)

    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    component_ids = expected_component_ids(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, pair))
        ),
    )
    return {
        doc_id: (
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    }


def collect_groups(df):
    return collect_by_id(df, "n_shingles", "component_id", "kept")


def shuffle_texts(texts):
    return dict(enumerate(random.Random(0).sample(texts, len(texts))))


def replace_random_words(words, seed, n_edits):
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def test_handles_chains_borderline_clusters_and_exact_threshold(spark):
    chain_words = random_words("stream", 600)
    base_words = random_words("original", 140)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    texts += [
        replace_random_words(base_words, seed, 2 + seed % 3) for seed in range(90)
    ]
    for seed in range(40):
        words = random_words(seed, 104)
        texts += [" ".join(words), "\t".join(words[: 78 + seed % 2]).upper()]
    texts = shuffle_texts(texts + texts[::7])
    assert collect_groups(
        find_near_copies(make_documents(spark, texts), tile_rows=8)
    ) == expected_groups(texts)


def test_links_hot_groups_without_all_pairs_comparison(spark, monkeypatch):
    base_words = random_words("hot", 150)
    passage = random_text("passage", 80)
    texts = [replace_random_words(base_words, seed, 1) for seed in range(400)] + [
        random_text("copy", 30)
    ] * 400
    texts += [f"{passage} {random_text(seed, 45)}" for seed in range(700)]
    # Pages from one template have near-duplicate signatures, but a Jaccard similarity of only 2/3.
    texts += [
        f"{random_text('template', 200)} {random_text(-seed, 50)}"
        for seed in range(1, 200)
    ]
    texts = shuffle_texts(texts + [f"{text} tail" for text in texts[800::20]])
    non_core_counts, original_links = [], Groups.links

    def links_spy(groups, similar):
        non_core_counts.extend(
            collect_by_id(
                groups.members.filter("NOT in_core").groupBy("group").count(), "count"
            ).values()
        )
        return original_links(groups, similar)

    monkeypatch.setattr(Groups, "links", links_spy)
    monkeypatch.setattr(crowds, "CROWDED_BLOCKS", 1)
    assert collect_groups(
        find_near_copies(make_documents(spark, texts), tile_rows=16)
    ) == expected_groups(texts)
    assert max(non_core_counts) <= 16


def test_oversized_group_preserves_links_from_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(crowds, "CROWDED_BLOCKS", 1)
    rng = random.Random(6)
    passages = [random_words(f"passage {i}", 30) for i in range(5)]
    prefixes = (
        [word for passage in passages if rng.random() < 0.85 for word in passage]
        for _ in range(400)
    )
    texts = shuffle_texts(
        [
            " ".join(prefix + random_words(rng.randrange(600), rng.randint(8, 50)))
            for prefix in prefixes
        ]
    )
    assert collect_groups(
        find_near_copies(make_documents(spark, texts), tile_rows=24)
    ) == expected_groups(texts)


def test_links_chain_when_each_document_fills_a_block(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_BYTES", 100)
    chain_words = random_words("stream", 200)
    texts = shuffle_texts(
        [" ".join(chain_words[start : start + 100]) for start in range(0, 90, 10)]
    )
    assert collect_groups(
        find_near_copies(make_documents(spark, texts))
    ) == expected_groups(texts)


def test_handles_edge_case_documents(spark):
    documents = make_edge_case_documents(spark)
    expected = expected_groups(EDGE_CASE_TEXTS)
    assert collect_groups(find_near_copies(documents)) == expected
    expected_deduplicated = {
        doc_id: tuple(CONFLICTING_COLUMNS)
        for doc_id, (_, _, is_kept) in expected.items()
        if is_kept
    }
    assert (
        collect_by_id(drop_near_copies(documents), *CONFLICTING_COLUMNS)
        == expected_deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    assert collect_groups(near_copy_groups(spark, corpus_dir)) == expected_groups(
        corpus
    )


def test_minhash_collision_rate_and_independence_match_lsh_assumptions():
    minhash, texts = MinHash(), []
    for seed in range(400):
        texts += [
            " ".join(random_words(seed, 104)[:length]).encode() for length in (104, 79)
        ]
    signatures = minhash.signatures(minhash.hashed_shingles(texts))
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.mean(axis=1).std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / 250), rel=0.15
    )
    assert matches.reshape(400, 50, 5).all(axis=2).mean() == pytest.approx(
        0.75**5, abs=0.015
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    ids = random.Random(4).sample(range(-2000, 2000), 1500)
    edges = [
        *pairwise(ids[:500]),
        *((ids[500], leaf) for leaf in ids[501:1400]),
        *zip(ids[1400::2], ids[1401::2]),
    ]
    edges_df = create_literal_table(
        spark, [*edges, *edges[::9], (ids[0], ids[0])], "a long, b long"
    )
    assert collect_by_id(
        connected_components(edges_df), "component"
    ) == expected_component_ids(ids, edges)
