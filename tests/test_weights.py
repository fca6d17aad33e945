"""Tests for the PageRank weights of pages, items and topics."""

from collections import Counter
from unittest.mock import patch

import pytest

from knotwork.graph import network
from knotwork.graph import pagerank as graph_pagerank
from knotwork.operators import weights
from knotwork.serving.contributions import weight_sources
from knotwork.session import create_literal_table
from tests.compare import assert_rows, collect_rows
from tests.model import group_by_key, propagate_increments, pagerank


def test_page_weights(spark, world):
    assert_rows(weights.page_weights(spark, world.folder), world.graph.weights.items())


def test_weighted_pages(spark, world):
    weight_by_wid = world.graph.weights
    expected = [
        (
            p.line_no,
            p.wid,
            p.title,
            weight_by_wid.get(p.wid, 0.15),
            p.wid in weight_by_wid,
        )
        for p in world.pages
    ]
    assert_rows(weights.weighted_pages(spark, world.folder), expected)


def test_page_weights_by_tolerance(spark, world):
    edges, expected = world.graph.edges, []
    baseline = pagerank(edges, 0.0001)
    for tolerance in (0.15, 0.01, 0.0001):
        _, n_steps = propagate_increments(edges, tolerance)
        expected += [
            (tolerance, v, w, n_steps, w / baseline[v])
            for v, w in pagerank(edges, tolerance).items()
        ]
    assert_rows(weights.page_weights_by_tolerance(spark, world.folder), expected)


def test_relationship_weights(spark, world):
    weight_by_id = pagerank(
        Counter((src, dest) for src, dest, _ in world.relationships)
    )
    items = world.latest_items
    expected = [
        (id_, weight_by_id.get(id_, 0.15), id_ in weight_by_id, id_ in items)
        for id_ in {*weight_by_id, *items}
    ]
    assert_rows(weights.relationship_weights(spark, world.folder), expected)


def test_topic_page_weights(spark, world):
    wids = {
        id_: wid
        for id_, (_, wid, _) in world.weighted_items.items()
        if wid and wid in world.graph.weights
    }
    expected = []
    for topic, seeds in group_by_key(
        (topic, wids[id_]) for id_, topic in world.related_by("P4") if id_ in wids
    ).items():
        totals, _ = propagate_increments(world.graph.edges, 0.01, start=seeds)
        mass, seeds = sum(totals.values()), set(seeds)
        expected += [
            (topic, wid, total / mass, wid in seeds) for wid, total in totals.items()
        ]
    assert_rows(weights.topic_page_weights(spark, world.folder), expected)


def test_weight_sources(spark, world):
    edges, sent = world.graph.edges, Counter()
    totals, _ = propagate_increments(edges, 0.01, sent=sent)
    out_degrees = Counter(src for src, _ in edges.elements())
    scale = len(totals) / (sum(totals.values()) or 1)
    contribs_by_wid = group_by_key(
        (dst, (0.85 * sent[src] * n / out_degrees[src] * scale, src))
        for (src, dst), n in edges.items()
    )
    expected = []
    for wid, contribs in contribs_by_wid.items():
        weight, ranked = world.graph.weights[wid], sorted(
            contribs, key=lambda entry: (-round(entry[0], 6), entry[1])
        )
        assert sum(contrib for contrib, _ in contribs) + 0.15 * scale == pytest.approx(
            weight
        )
        expected += [
            (wid, src, contrib, contrib / weight, rank)
            for rank, (contrib, src) in enumerate(ranked, 1)
        ]
    assert_rows(weight_sources(spark, world.folder), expected)


def make_edge_table(spark, edges):
    return create_literal_table(spark, edges, "src bigint, dst bigint")


@pytest.mark.parametrize(
    ("edges", "tolerance", "expected"),
    [
        (
            [(1, 2), (1, 2), (1, 3), (3, 3), (3, 1), (2, 0)],
            0.01,
            [1.129513969, 0.869224152, 0.890729352, 1.110532528],
        ),
        ([(1, 2), (2, 3)], 0.01, [0.553250346, 1.023513140, 1.423236515]),
        ([(1, 2), (2, 3)] * 2, 0.01, [0.553250346, 1.023513140, 1.423236515]),
        ([(1, 2), (2, 3)], 0.15, [1, 1, 1]),
    ],
    ids=["repeats and loops", "chain", "doubled edges", "nothing sent"],
)
def test_pagerank_matches_known_weights(spark, edges, tolerance, expected):
    actual = sorted(
        collect_rows(graph_pagerank.pagerank(make_edge_table(spark, edges), tolerance))
    )
    assert [weight for _, weight in actual] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("narrowing_share", "max_list"), [(0, 1000), (0.25, 1000), (0.25, 4)]
)
def test_edge_pruning_and_hub_splitting_preserve_weights(
    spark, monkeypatch, narrowing_share, max_list
):
    # Many vertices link to the head of a long chain, whose tail becomes inactive before their updates reach it.
    edges = [(src, 0) for src in range(100, 300)] + [(n, n + 1) for n in range(22)]
    edges += [(22, 21)] * 9 + [(22, 400 + n) for n in range(9)]
    monkeypatch.setattr(graph_pagerank, "NARROWING_SHARE", narrowing_share)
    monkeypatch.setattr(network, "MAX_LIST", max_list)
    with patch.object(
        network.Network, "leaving", autospec=True, side_effect=network.Network.leaving
    ) as pruning_spy:
        actual_df = graph_pagerank.pagerank_by_tolerance(
            make_edge_table(spark, edges), [0.1]
        )[0.1]
    assert (pruning_spy.call_count > 1) == (narrowing_share > 0)
    assert_rows(actual_df.select("id", "weight"), pagerank(Counter(edges), 0.1).items())
    assert_rows(
        actual_df.selectExpr("max(last_step)"),
        [(propagate_increments(Counter(edges), 0.1)[1],)],
    )


@pytest.mark.parametrize("tolerance", [0, -1, float("nan"), None, True, "0.01"])
def test_pagerank_rejects_invalid_tolerance(spark, tolerance):
    with pytest.raises(ValueError, match="positive number"):
        graph_pagerank.pagerank(make_edge_table(spark, [(1, 2)]), tolerance)
