"""Weakly and strongly connected components."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.network import STEPS_PER_JOB, Network, Superstep
from knotwork.operators.keyed import lookup
from knotwork.operators.links import (
    PageGraph,
    to_bidirectional_edges,
    to_undirected_edges,
)
from knotwork.scratch import store


def _label_step(level: int) -> Superstep:
    """Build a superstep in which each vertex adopts the `label` with the lowest hash and propagates it if new.

    The hash differs per level, so that no ordering of vertex IDs causes slow convergence.
    """
    label_hash = f"xxhash64(label, {level})"
    return Superstep(
        sends="is_new",
        merge=(
            f"min_by(label, {label_hash}) AS label",
            f"min({label_hash}) < min(if(stays, {label_hash}, NULL)) AS is_new",
        ),
    )


def _initial_labels(network: Network) -> DataFrame:
    return network.vertices.selectExpr("*", "id AS label", "true AS is_new")


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from a table of `id` and `label`."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            labels.selectExpr(f"id AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def relabel(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Map each `label` through `coarse_labels` (`id` to `label`), leaving unmatched labels unchanged."""
    joined = lookup(
        labels, coarse_labels.selectExpr("id AS label", "label AS coarser"), "label"
    )
    return joined.selectExpr("id", "coalesce(coarser, label) AS label")


def with_group_id_and_size(labels: DataFrame, group_col: str) -> DataFrame:
    """Add the minimum `id` per `label` as `group_col`, and the row count per `label` as `<group_col>_size`."""
    groups = labels.groupBy("label").agg(
        F.expr(f"min(id) AS {group_col}"), F.expr(f"count(*) AS {group_col}_size")
    )
    return lookup(labels, groups, "label")


def weak_component_labels(pairs: DataFrame) -> DataFrame:
    """Return `id` and `label` for each vertex of the undirected `pairs`; connected vertices share a label.

    Labels propagate for a few supersteps. If they have not converged, the graph is contracted to one vertex
    per label, so a path of n vertices takes O(log n) levels.
    """
    labels_by_level = []
    for level in count():
        with Network(to_bidirectional_edges(pairs).drop("reversed")) as network:
            propagated = network.advance(
                _initial_labels(network), _label_step(level), STEPS_PER_JOB
            )
            labels, metrics = network.store_measured(
                propagated, unsettled=F.count_if("is_new")
            )
        labels_by_level.append(labels.drop("is_new"))
        if not metrics["unsettled"]:
            break
        cross_label_edges = with_endpoint_labels(
            network.edges.filter("src < dst"), labels
        ).filter("src_label != dst_label")
        pairs = to_undirected_edges(
            cross_label_edges.selectExpr("src_label AS src", "dst_label AS dst")
        )
    return reduce(
        lambda coarser, finer: relabel(finer, coarser), reversed(labels_by_level)
    )


def _propagate_labels(network: Network, level: int) -> DataFrame:
    """Return, for each vertex and layer, the `label` with the lowest hash among the vertices that reach it.

    Between jobs, pointer jumping replaces each label with that label's own label to speed up long paths.
    """
    state = _initial_labels(network)
    while True:
        propagated = network.advance(state, _label_step(level), STEPS_PER_JOB)
        state, metrics = network.store_measured(
            propagated, unsettled=F.count_if("is_new")
        )
        if not metrics["unsettled"]:
            return state
        parent_labels = state.selectExpr(
            "id AS label", "label AS onward", *network.layers
        )
        joined = lookup(state, parent_labels, ["label", *network.layers])
        state = store(
            joined.selectExpr(
                "id",
                *network.layers,
                "onward AS label",
                "is_new OR onward != label AS is_new",
            )
        )


def strong_component_labels(edges: DataFrame) -> DataFrame:
    """Return `id` and its strongly connected component `label`. Singleton components may be omitted.

    Labels propagate both forwards and backwards. A vertex whose two labels match belongs to that label's
    component. The remaining vertices go to the next level, keeping only edges whose endpoints match on
    both labels, since no other edge can lie within a component.
    """
    resolved_labels = []
    for level in count():
        with Network(to_bidirectional_edges(edges), layers=["reversed"]) as network:
            if resolved_labels and not network.n_edges:
                break
            converged = _propagate_labels(network, level)
        label_pair_expr = "struct(max(if(reversed, NULL, label)) AS above, max(if(reversed, label, NULL)) AS below) AS label"
        labels = store(converged.groupBy("id").agg(F.expr(label_pair_expr)))
        resolved_labels.append(
            labels.filter("label.above = label.below").selectExpr(
                "id", "label.above AS label"
            )
        )
        edges = (
            with_endpoint_labels(network.edges.filter("NOT reversed"), labels)
            .filter("src_label = dst_label AND src_label.above != src_label.below")
            .select("src", "dst")
        )
    return reduce(DataFrame.union, resolved_labels)


def _fill_missing_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    return store(
        vertices.toDF("id")
        .join(labels, "id", "left")
        .selectExpr("id", "coalesce(label, id) AS label")
    )


def weak_components(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `id`, `component` and `component_size` for each of the distinct `vertices`."""
    return with_group_id_and_size(
        _fill_missing_labels(vertices, weak_component_labels(pairs)), "component"
    ).drop("label")


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id`, `component`, `component_size` and `is_trap` (the component has internal but no outgoing edges)."""
    labels = _fill_missing_labels(
        vertices, strong_component_labels(edges.filter("src != dst"))
    )
    trap_flags = (
        with_endpoint_labels(edges, labels)
        .groupBy(F.expr("src_label AS label"))
        .agg(F.expr("every(src_label = dst_label) AS is_trap"))
    )
    return (
        lookup(with_group_id_and_size(labels, "component"), trap_flags, "label")
        .fillna({"is_trap": False})
        .drop("label")
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the page graph, between which no PageRank weight flows."""
    graph = PageGraph.read(spark, data_dir)
    return weak_components(
        graph.numbered_pages, graph.neighbour_pairs
    ).withColumnRenamed("id", "wid")


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the page graph, flagging spider traps that accumulate weight."""
    graph = PageGraph.read(spark, data_dir)
    return strong_components(
        graph.numbered_pages, store(graph.page_edges)
    ).withColumnRenamed("id", "wid")
