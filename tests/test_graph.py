"""Tests for connected components, shortest paths, co-citation, communities, the class hierarchy and redirects."""

import math
from collections import Counter
from itertools import pairwise, permutations
from random import Random
from unittest.mock import patch

import pytest

from knotwork import scratch
from knotwork.graph import (
    cocitation,
    communities,
    components,
    distances,
    hierarchy,
    network,
)
from knotwork.session import create_literal_table
from tests.compare import assert_rows, collect_rows
from tests.model import shortest_distances, group_by_key, pagerank


def build_undirected_adjacency(edges):
    return {
        vertex: set(neighbors)
        for vertex, neighbors in group_by_key(
            [*edges, *((b, a) for a, b in edges)]
        ).items()
    }


def numbered_pages(world):
    return sorted({page.wid for page in world.pages} - {0})


def weakly_connected_components(vertices, edges):
    adjacency = build_undirected_adjacency(edges)
    component_by_vertex = {}
    for vertex in vertices:
        if vertex not in component_by_vertex:
            members = sorted(shortest_distances(vertex, adjacency))
            component_by_vertex.update(dict.fromkeys(members, members))
    return component_by_vertex


def expected_scc_rows(vertices, edges):
    successors = group_by_key(edges)
    predecessors = group_by_key((b, a) for a, b in edges)
    rows = {}
    for vertex in sorted(vertices):
        if vertex not in rows:
            members = {vertex}
            if successors[vertex] and predecessors[vertex]:
                members = (
                    shortest_distances(vertex, successors).keys()
                    & shortest_distances(vertex, predecessors).keys()
                )
            targets = {dst for src in members for dst in successors[src]}
            rows.update(
                dict.fromkeys(
                    members,
                    (vertex, len(members), bool(targets) and targets <= members),
                )
            )
    return [(vertex, *row) for vertex, row in rows.items()]


def expected_cocitation_rows(edges):
    in_degrees = Counter(dst for _, dst in edges)
    pair_counts = Counter(
        pair
        for targets in group_by_key(edges).values()
        for pair in permutations(targets, 2)
    )
    related = group_by_key(
        (a, (-n / (in_degrees[a] + in_degrees[b] - n), b, n))
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    return [
        (wid, rank, related_wid, n, -neg_jaccard)
        for wid, candidates in related.items()
        for rank, (neg_jaccard, related_wid, n) in enumerate(sorted(candidates)[:5], 1)
    ]


def find_ancestors(world):
    """Return a mapping from each class to {ancestor: depth}."""
    parents = dict(group_by_key(world.related_by("P2")))
    depths_by_class = {
        class_id: shortest_distances(None, parents | {None: direct})
        for class_id, direct in parents.items()
    }
    return {
        class_id: {key: depth for key, depth in depths.items() if depth}
        for class_id, depths in depths_by_class.items()
    }


def modularity(adjacency, community):
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[a] == community[b] for a in adjacency for b in adjacency[a]
    )
    community_degrees = group_by_key(
        (community[vertex], len(neighbors)) for vertex, neighbors in adjacency.items()
    )
    return internal_degree / total_degree - sum(
        (sum(degrees) / total_degree) ** 2 for degrees in community_degrees.values()
    )


def test_link_components(spark, world):
    component_by_vertex = weakly_connected_components(
        numbered_pages(world), world.graph.simple_edges
    )
    expected = [
        (wid, members[0], len(members)) for wid, members in component_by_vertex.items()
    ]
    assert_rows(components.link_components(spark, world.folder), expected)


def test_link_strong_components(spark, world):
    expected = expected_scc_rows(
        numbered_pages(world), [edge for edge in world.graph.edges if 0 not in edge]
    )
    assert_rows(components.link_strong_components(spark, world.folder), expected)


def expected_distance_rows(edges):
    successors = group_by_key(edges)
    predecessors = group_by_key((b, a) for a, b in edges)
    rows = []
    for landmark in sorted(
        predecessors, key=lambda wid: (-len(predecessors[wid]), wid)
    )[:3]:
        hops = shortest_distances(landmark, successors)
        for wid, n in hops.items():
            rows.append(
                (
                    landmark,
                    wid,
                    n,
                    min(
                        (v for v in predecessors[wid] if hops.get(v) == n - 1),
                        default=None,
                    ),
                )
            )
    return rows


def test_link_distances(spark, world):
    assert_rows(
        distances.link_distances(spark, world.folder),
        expected_distance_rows(world.graph.simple_edges),
    )


def test_related_pages(spark, world):
    assert_rows(
        cocitation.related_pages(spark, world.folder),
        expected_cocitation_rows(world.graph.simple_edges),
    )


def test_class_ancestors(spark, world):
    ancestors = find_ancestors(world)
    expected = [
        (class_id, ancestor, depth, class_id in ancestors.get(ancestor, ()))
        for class_id, depths in ancestors.items()
        for ancestor, depth in depths.items()
    ]
    assert_rows(hierarchy.class_ancestors(spark, world.folder), expected)


def test_class_weight_rollup(spark, world):
    ancestors = find_ancestors(world)
    weighted_items = world.weighted_items
    direct = {
        (class_id, id_)
        for id_, class_id in world.related_by("P1")
        if id_ in world.latest_items
    }
    inherited = {
        (ancestor, id_)
        for class_id, id_ in direct
        for ancestor in ancestors.get(class_id, ())
    }
    n_direct = Counter(class_id for class_id, _ in direct)
    expected = []
    for class_id, members in group_by_key(direct | inherited).items():
        weights = [weighted_items[id_][2] for id_ in members if id_ in weighted_items]
        expected.append(
            (
                class_id,
                n_direct[class_id],
                len(members),
                len(weights),
                float(sum(weights)),
            )
        )
    assert_rows(hierarchy.class_weight_rollup(spark, world.folder), expected)


def test_ancestor_pairs_are_not_materialized_for_empty_classes(spark):
    depth, row_counts = 3000, []
    chain_df = spark.range(depth + 1).selectExpr(
        "id", f"if(id < {depth}, id + 1, id - 2)"
    )

    def store_and_count(df):
        stored_df = scratch.store(df)
        row_counts.append(stored_df.count())
        return stored_df

    with patch.object(hierarchy, "store", store_and_count):
        result_df = hierarchy.ancestors_including_self(
            create_literal_table(spark, [(0,), (depth,)], "class_id long"), chain_df
        )
    assert_rows(
        result_df,
        [
            *((0, ancestor) for ancestor in range(depth + 1)),
            *((depth, depth - offset) for offset in range(3)),
        ],
    )
    assert max(row_counts) == depth + 1


def expected_redirect_targets(world):
    """Return a mapping from each redirect title to (wid, status, final title, final wid, hops)."""
    pages = {page.title: page for page in world.pages}

    def resolve_redirect(title):
        visited = set()
        while title in pages and pages[title].redirect:
            if title in visited:
                return "loop", None, None, None
            visited.add(title)
            title = pages[title].redirect
        return (
            ("resolved", title, pages[title].wid, len(visited))
            if title in pages
            else ("broken", None, None, None)
        )

    return {
        title: (page.wid, *resolve_redirect(title))
        for title, page in pages.items()
        if page.redirect
    }


def test_link_communities(spark, world):
    adjacency = build_undirected_adjacency(world.graph.simple_edges)
    rows = collect_rows(communities.link_communities(spark, world.folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (wid, len(neighbors)) for wid, neighbors in adjacency.items()
    )
    members = group_by_key(sorted((community, wid) for wid, _, community, _ in rows))
    component_by_vertex = weakly_connected_components(
        adjacency, world.graph.simple_edges
    )
    for wid, _, community, size in rows:
        assert (community, size) == (members[community][0], len(members[community]))
        assert component_by_vertex[wid] is component_by_vertex[community]
    if rows:
        assert modularity(adjacency, {row[0]: row[2] for row in rows}) >= 0.3


def make_edge_table(spark, edges):
    return create_literal_table(spark, sorted(edges), "src bigint, dst bigint")


@pytest.mark.parametrize("narrow_links", [1, 6])
def test_cocitation_is_exact_for_high_out_degree_sources(spark, narrow_links):
    rng = Random(narrow_links)
    out_degrees = [70, 60, 60, 25, 12, 9, 7] + [rng.randint(1, 6) for _ in range(40)]
    edges = {
        (100 + src, dst)
        for src, degree in enumerate(out_degrees)
        for dst in rng.sample(range(80), degree)
    }
    assert_rows(
        cocitation.most_cocited(
            make_edge_table(spark, edges), narrow_links=narrow_links
        ),
        expected_cocitation_rows(edges),
    )


def test_long_chain_and_split_hub_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(network, "MAX_LIST", 50)
    edges = [*pairwise(range(1, 2001)), *((2000, leaf) for leaf in range(2001, 3001))]
    result_df = components.weak_components(
        spark.range(1, 3002), make_edge_table(spark, edges)
    )
    assert_rows(
        result_df, [(wid, 1, 3000) for wid in range(1, 3001)] + [(3001, 3001, 1)]
    )


def test_scc_converges_in_few_jobs_on_long_cycle_with_tails(spark):
    edges = [*pairwise(range(1, 1031)), (1020, 10)]
    with patch.object(
        components, "_label_step", wraps=components._label_step
    ) as label_step_spy:
        result_df = components.strong_components(
            spark.range(1, 1031), make_edge_table(spark, edges)
        )
    assert_rows(result_df, expected_scc_rows(range(1, 1031), edges))
    assert label_step_spy.call_count < 30


def test_distances_on_long_cycle_with_shortcuts(spark):
    edges = [
        *pairwise([*range(1, 31), 2**40, 1]),
        (3, 9),
        (12, 14),
        (13, 15),
        (20, 2**40),
    ]
    assert_rows(
        distances.landmark_distances(make_edge_table(spark, edges)),
        expected_distance_rows(edges),
    )


def test_distances_on_long_chains_converge_in_few_jobs(spark):
    directed = [*pairwise(range(1, 5001))]
    bidirectional = [*pairwise(range(5000, 8001))]
    edges = [
        *directed,
        *bidirectional,
        *((b, a) for a, b in bidirectional),
        (40, 900),
        (2000, 7000),
        (2500, 6500),
        (30, 9000),
    ]
    edges += [
        (src, landmark) for src in range(10_000, 10_005) for landmark in (1, 2, 8000)
    ]
    with patch.object(
        scratch, "new_folder", wraps=scratch.new_folder
    ) as new_folder_spy:
        assert_rows(
            distances.landmark_distances(make_edge_table(spark, edges)),
            expected_distance_rows(edges),
        )
    assert new_folder_spy.call_count < 10 + math.log2(len(edges))


def test_detects_communities_in_ring_of_cliques(spark):
    edges = {
        (a, b) for a, b in permutations(range(48), 2) if a < b and a // 8 == b // 8
    }
    edges |= {(last, last + 1) for last in range(7, 47, 8)} | {(0, 47)}
    result_df = communities.find_communities(make_edge_table(spark, edges))
    assert_rows(
        result_df.select("id", "community"),
        [(vertex, vertex // 8 * 8) for vertex in range(48)],
    )


def test_candidate_moves_are_partitioned_by_vertex_and_unchanged_for_hubs(
    spark, monkeypatch
):
    degrees = {0: 5, 1: 1, 2: 1, 3: 1}
    edges = [(0, 0, 2, 5)] + [
        (a, b, 1, degrees[b]) for leaf in (1, 2, 3) for a, b in ((0, leaf), (leaf, 0))
    ]
    state_df = create_literal_table(
        spark,
        [(id_, n, id_ // 2) for id_, n in degrees.items()],
        "id long, degree long, label long",
    )
    expected = [(0, 0, 1, 2, True), (0, 1, 2, 0, False), (1, 0, 1, 0, True)]
    expected += [
        row
        for leaf in (2, 3)
        for row in ((leaf, 0, 1, 0, False), (leaf, 1, 0, 0, True))
    ]
    columns = "id", "label", "weight", "inner_weight", "is_own"
    with network.Network(
        create_literal_table(
            spark, edges, "src long, dst long, weight long, dst_degree long"
        )
    ) as graph:
        moves_df = communities._candidate_moves(graph, state_df, has_hubs=False)
        dfs = moves_df, moves_df.groupBy("id").sum()
        assert (
            len(
                {
                    df._jdf.queryExecution().executedPlan().toString().count("Exchange")
                    for df in dfs
                }
            )
            == 1
        )
        assert_rows(graph.store(moves_df).select(*columns), expected)
        monkeypatch.setattr(communities, "MAX_OFFERS", 2)
        assert_rows(
            graph.store(
                communities._candidate_moves(graph, state_df, has_hubs=True)
            ).select(*columns),
            expected,
        )
        next_state_df, modularity = communities._sweep(
            graph, state_df, 8, 0, has_hubs=True
        )
        assert_rows(next_state_df.select("id", "label"), [(id_, 0) for id_ in degrees])
        assert modularity == 4 / 8 - (6**2 + 2**2) / 8**2
