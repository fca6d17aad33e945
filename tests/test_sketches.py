"""Tests comparing sketch estimates with exact results."""

from collections import Counter

from knotwork.sketches import cardinality, heavy_targets, quantiles, reach
from tests.compare import assert_rows, collect_rows
from tests.model import group_by_key


def test_approx_property_cardinality(spark, world):
    triples_by_group = group_by_key(
        (("property", triple[2]), triple) for triple in world.relationships
    )
    triples_by_group["all", None] = world.relationships
    rows = collect_rows(cardinality.approx_property_cardinality(spark, world.folder))
    assert Counter(row[:2] for row in rows) == Counter(triples_by_group.keys())
    for scope, prop, n, *estimates in rows:
        assert n == len(triples_by_group[scope, prop])
        for endpoint, estimate in enumerate(estimates):
            exact = len({triple[endpoint] for triple in triples_by_group[scope, prop]})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_weight_quantiles(spark, world):
    weighted_items = world.weighted_items
    weights_by_class = group_by_key(
        (class_id, weighted_items[id_][2])
        for id_, class_id in world.related_by("P1")
        if id_ in weighted_items
    )
    rows = sorted(collect_rows(quantiles.approx_weight_quantiles(spark, world.folder)))
    levels = (0.25, 0.5, 0.9, 0.99)
    assert [row[:3] for row in rows] == [
        (key, level, len(weights_by_class[key]))
        for key in sorted(weights_by_class)
        for level in levels
    ]
    for class_id, quantile, n, weight in rows:
        n_below = sum(
            other < weight * (1 - 1e-9) for other in weights_by_class[class_id]
        )
        n_at_or_below = sum(
            other <= weight * (1 + 1e-9) for other in weights_by_class[class_id]
        )
        assert n_below < n_at_or_below
        assert n_below / n - 0.005 <= quantile <= n_at_or_below / n + 0.005
    for quantile_values in group_by_key((row[0], row[3]) for row in rows).values():
        assert quantile_values == sorted(quantile_values)


def test_approx_heavy_link_targets(spark, world):
    n_links = Counter(target for page in world.pages for target in page.targets)
    total = n_links.total()
    expected = [(target, n, total) for target, n in n_links.items() if 500 * n >= total]
    assert_rows(heavy_targets.approx_heavy_link_targets(spark, world.folder), expected)


def test_approx_page_reach(spark, world):
    edges = [edge for edge in world.graph.edges if 0 not in edge]
    estimates_by_wid = {
        wid: estimates
        for wid, *estimates in collect_rows(
            reach.approx_page_reach(spark, world.folder)
        )
    }
    assert estimates_by_wid.keys() == {endpoint for edge in edges for endpoint in edge}
    assert all(
        1 <= one_hop <= two_hop <= three_hop
        for one_hop, two_hop, three_hop in estimates_by_wid.values()
    )
    # Represent each set of source pages as an integer bitset.
    sources = {wid: 1 << bit for bit, wid in enumerate(estimates_by_wid)}
    for hop in range(3):
        previous_sources = dict(sources)
        for src, dst in edges:
            sources[dst] |= previous_sources[src]
        errors = [
            (abs(estimates_by_wid[wid][hop] - bitset.bit_count()), bitset.bit_count())
            for wid, bitset in sources.items()
        ]
        assert sum(
            error <= max(0.15 * exact, 1) for error, exact in errors
        ) >= 0.95 * len(errors)
        assert all(error <= max(0.5 * exact, 2) for error, exact in errors)
