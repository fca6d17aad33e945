"""Tests for candidate scoring in relationship completion."""

from collections import Counter
from random import Random

from knotwork.learning import completion
from knotwork.session import create_literal_table
from tests.compare import assert_rows
from tests.model import group_by_key


def test_frequent_candidates_are_fully_counted_without_being_materialized(
    spark, monkeypatch
):
    rng = Random(0)
    ids = [f"Q{number}" for number in range(100)]
    known = {
        (rng.choice(ids), rng.choice(ids[:40]), rng.choice("PR")) for _ in range(250)
    }
    links = {(rng.choice(ids), rng.choice(ids)) for _ in range(80)} | {
        row[:2] for row in sorted(known)[::5]
    }
    queries = [(src, "P") for src in ids[::10]]

    target_counts = Counter(row[1:] for row in known)
    n_known = Counter((src, prop) for src, _, prop in known)
    vertices = {vertex for row in known for vertex in row[:2]}
    reverse_edges = {(dest, src) for src, dest, _ in known}
    candidates = []
    for src, prop in {*queries, *n_known}:
        ranked = sorted(
            (-n, dest)
            for (dest, other_prop), n in target_counts.items()
            if other_prop == prop
        )
        frequent_targets = {dest for _, dest in ranked[: n_known[src, prop] + 10]}
        for dest in frequent_targets | {
            dest
            for edge_src, dest in links | reverse_edges
            if edge_src == src and dest in vertices
        }:
            n_uses = target_counts[dest, prop] - ((src, dest, prop) in known)
            features = (
                prop,
                (src, dest) in links,
                (src, dest) in reverse_edges,
                (n_uses + 1).bit_length(),
            )
            candidates.append(((src, dest, prop), features, n_uses))
    labels = group_by_key(
        (features, triple in known)
        for triple, features, _ in candidates
        if n_known[triple[::2]]
    )
    new_candidates = group_by_key(
        (
            triple[::2],
            (-sum(labels[features]) / (len(labels[features]) + 10), -n_uses, triple[1]),
        )
        for triple, features, n_uses in candidates
        if triple not in known
    )
    expected = [
        (*query, rank, dest, -neg_score)
        for query in queries
        for rank, (neg_score, _, dest) in enumerate(
            sorted(new_candidates[query])[:10], 1
        )
    ]

    stored_dfs, original_store = [], completion.store
    monkeypatch.setattr(
        completion,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    triples_df = create_literal_table(
        spark, sorted(known), "src string, dest string, property string"
    )
    proposals_df = completion.propose_targets(
        create_literal_table(spark, queries, "src string, property string"),
        triples_df,
        create_literal_table(spark, sorted(links), "src string, dest string"),
        completion.rank_targets(triples_df),
    )
    assert_rows(proposals_df, expected)
    assert max(df.count() for df in stored_dfs) < len(candidates) / 2
