"""Tests for pattern mining over properties and classes."""

from collections import Counter
from itertools import product

from knotwork.mining import paths, properties, schema, suggestions
from knotwork.session import create_literal_table
from tests.compare import assert_rows
from tests.model import group_by_key


def get_non_loop_relationships(world):
    return {(src, dest, prop) for src, dest, prop in world.relationships if src != dest}


def test_property_usage(spark, world):
    edges_by_prop = group_by_key(
        (prop, (src, dest)) for src, dest, prop in world.relationships
    )
    definitions = world.latest_properties
    expected = []
    for prop in {*edges_by_prop, *definitions}:
        dests_by_src, dest_counts = group_by_key(set(edges_by_prop[prop])), Counter(
            dest for _, dest in edges_by_prop[prop]
        )
        label = definitions[prop].label("en") if prop in definitions else None
        counts = (
            len(edges_by_prop[prop]),
            len(dests_by_src),
            len(dest_counts),
            sum(len(dests) > 1 for dests in dests_by_src.values()),
        )
        top_dest = min(
            dest_counts,
            key=lambda dest, dest_counts=dest_counts: (-dest_counts[dest], dest),
            default=None,
        )
        expected.append((prop, prop in definitions, label, *counts, top_dest))
    assert_rows(properties.property_usage(spark, world.folder), expected)


def test_class_relationship_summary(spark, world):
    triples = {
        (src, dest, prop)
        for src, dest, prop in world.relationships
        if src != "00" and dest != "Q0"
    }
    classes = group_by_key((src, dest) for src, dest, prop in triples if prop == "P1")
    totals = Counter(prop for _, _, prop in triples)
    sources = group_by_key(
        ((src_class, prop, dest_class), src)
        for src, dest, prop in triples
        for src_class, dest_class in product(
            classes[src] or [""], classes[dest] or [""]
        )
        if prop != "P1"
    )
    expected = [
        (*key, len(ids), len(set(ids)), len(ids) / totals[key[1]])
        for key, ids in sources.items()
    ]
    assert_rows(schema.class_relationship_summary(spark, world.folder), expected)


def test_skewed_dest_with_many_classes_avoids_join_explosion(spark):
    n = 100_000
    non_skewed_triples = "'s' || id, 'd' || id, 'P5', 'd' || id, 'c' || id, 'P1', 'd' || id, 'rare', 'P1'"
    stack_expr = f"stack(5, 's' || id, 'hot', 'P5', 'hot', 'c' || id, 'P1', {non_skewed_triples}) AS (src, dest, property)"
    summary_df = schema.summarise_classes(spark.range(n).selectExpr(stack_expr))
    counts_df = summary_df.groupBy("src_class", "n_relationships", "n_sources").count()
    assert_rows(counts_df, [("", n + 1, n, n), ("", n, n, 1)])


def test_inverse_property_pairs(spark, world):
    edges = get_non_loop_relationships(world)
    props_by_pair = group_by_key(((src, dest), prop) for src, dest, prop in edges)
    totals = Counter(edge[2] for edge in edges)
    inverse_counts = Counter(
        (prop, inverse)
        for src, dest, prop in edges
        for inverse in props_by_pair[dest, src]
    )
    expected = [
        (prop, inverse, n, totals[prop] - n, n / totals[prop])
        for (prop, inverse), n in inverse_counts.items()
    ]
    assert_rows(properties.inverse_property_pairs(spark, world.folder), expected)


def test_two_hop_paths(spark, world):
    edges = get_non_loop_relationships(world)
    out_edges = group_by_key((src, (dest, prop)) for src, dest, prop in edges)
    direct_pairs = {edge[:2] for edge in edges}
    endpoints = group_by_key(
        ((first, second), (a, c))
        for a, b, first in edges
        for c, second in out_edges[b]
        if c != a
    )
    expected = [
        (
            *key,
            len(pairs),
            sum(pair in direct_pairs for pair in pairs),
            len({a for a, _ in pairs}),
        )
        for key, pairs in endpoints.items()
    ]
    assert_rows(paths.two_hop_paths(spark, world.folder), expected)


def test_property_suggestions(spark, world):
    props_by_item = {
        id_: {prop for prop, statements in item.claims.items() if statements}
        for id_, item in world.latest_items.items()
    }
    cooccurrences = Counter(
        pair for props in props_by_item.values() for pair in product(props, props)
    )
    all_props = set().union(*props_by_item.values())
    expected = []
    for id_, props in props_by_item.items():
        scores = {
            q: max(
                (cooccurrences[p, q] / cooccurrences[p, p] for p in props), default=0
            )
            for q in all_props - props
        }
        top_suggestions = sorted(
            (-score, prop) for prop, score in scores.items() if score
        )[:3]
        expected += [
            (id_, rank, prop, -neg_score)
            for rank, (neg_score, prop) in enumerate(top_suggestions, 1)
        ]
    assert_rows(suggestions.property_suggestions(spark, world.folder), expected)


def test_missing_inverse_relationships(spark, world):
    edges = get_non_loop_relationships(world)
    props_by_pair = group_by_key(((src, dest), prop) for src, dest, prop in edges)
    totals = Counter(edge[2] for edge in edges)
    inverses_by_prop = group_by_key(
        (prop, inverse)
        for src, dest, prop in edges
        for inverse in props_by_pair[dest, src]
    )
    top_inverse = {
        prop: Counter(sorted(inverses)).most_common(1)[0]
        for prop, inverses in inverses_by_prop.items()
    }
    missing = [
        (dest, src, top_inverse[prop][0], prop, top_inverse[prop][1] / totals[prop])
        for src, dest, prop in edges
        if prop in top_inverse and (dest, src, top_inverse[prop][0]) not in edges
    ]
    assert_rows(
        properties.missing_mirror_relationships(spark, world.folder),
        [row for row in missing if row[4] >= 0.5],
    )
    edges_df = create_literal_table(
        spark, sorted(edges), "src string, dest string, property string"
    )
    assert_rows(properties.find_missing_inverse_edges(edges_df, min_share=0), missing)
