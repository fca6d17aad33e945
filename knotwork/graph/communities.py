"""Community detection with a parallel Louvain method (Blondel, Guillaume, Lambiotte, Lefebvre).

Vertices move to the neighbouring community with the highest modularity gain. When modularity stops improving,
each community is contracted to a single vertex and the process repeats on the smaller graph.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.components import (
    with_group_id_and_size,
    relabel,
    weak_component_labels,
    with_endpoint_labels,
)
from knotwork.graph.network import Network, Superstep
from knotwork.graph.triangles import count_neighbours
from knotwork.operators.keyed import lookup
from knotwork.operators.links import PageGraph, to_bidirectional_edges
from knotwork.scratch import store

# Stop a level after `PATIENCE` consecutive sweeps with a gain below `MIN_MODULARITY_GAIN`.
PATIENCE = 2
MIN_MODULARITY_GAIN = 0.005

N_SALTS = 256

# Vertices above this degree are hubs, whose candidate moves are aggregated across many tasks.
MAX_OFFERS = 500_000

# Sum each vertex's edge weights per neighbouring community, and flag its current community.
_CANDIDATE_MOVES_STEP = Superstep(
    sends="true",
    merge=(
        "coalesce(sum(weight) FILTER (WHERE NOT is_inner), 0) AS weight",
        "coalesce(sum(weight) FILTER (WHERE is_inner), 0) AS inner_weight",
        "any(weight IS NULL) AS is_own",
    ),
    lanes=["label", "volume"],
)


def _with_volumes(state: DataFrame) -> DataFrame:
    """Add `volume`, the total degree of each vertex's community. Salting avoids skew from very large communities."""
    salted = state.withColumn("part", F.expr(f"pmod(xxhash64(id), {N_SALTS})"))
    volumes = salted.groupBy("label", "part").agg(
        F.expr("sum(sum(degree)) OVER (PARTITION BY label) AS volume")
    )
    return salted.join(volumes, ["label", "part"]).drop("part")


def _candidate_moves(network: Network, state: DataFrame, has_hubs: bool) -> DataFrame:
    """Apply `_CANDIDATE_MOVES_STEP`, co-locating each non-hub vertex's rows in one partition for move selection."""
    messages = network.messages(
        _with_volumes(state), _CANDIDATE_MOVES_STEP.sends
    ).selectExpr(
        "dst AS id",
        *_CANDIDATE_MOVES_STEP.lanes,
        "weight",
        "id = dst AS is_inner",
        "if(stays, degree, dst_degree) AS degree",
    )
    subsets = [messages.filter(f"degree <= {MAX_OFFERS}").repartition("id")]
    if has_hubs:
        subsets.append(messages.filter(f"degree > {MAX_OFFERS}"))
    aggregated = (
        subset.groupBy("id", "degree", *_CANDIDATE_MOVES_STEP.lanes).agg(
            *map(F.expr, _CANDIDATE_MOVES_STEP.merge)
        )
        for subset in subsets
    )
    return reduce(DataFrame.union, aggregated)


def _sweep(
    network: Network,
    state: DataFrame,
    total_degree: int,
    iteration: int,
    has_hubs: bool,
) -> tuple[DataFrame, float]:
    """Run one synchronous round of moves. Return the new state and the modularity before the moves.

    Simultaneous moves could make neighbours swap communities indefinitely. Moves into a larger community are
    always allowed; other moves are limited to a hash-selected half of the vertices that changes each iteration.
    """
    gain = f"weight - degree * double(volume - if(is_own, degree, 0)) / {total_degree}"
    best_moves = (
        _candidate_moves(network, state, has_hubs)
        .groupBy("id", "degree")
        .agg(
            F.expr(
                f"max(struct({gain} AS gain, volume, label)) FILTER (WHERE NOT is_own) AS best"
            ),
            F.expr(
                f"max(struct({gain} AS gain, volume, label)) FILTER (WHERE is_own) AS own"
            ),
            F.expr("sum(weight + inner_weight) FILTER (WHERE is_own) AS inside"),
        )
    )
    is_larger = "(best.volume, best.label) > (own.volume, own.label)"
    is_sampled = f"{iteration} > 0 AND pmod(xxhash64(id, {iteration}), 2) = 0"
    label_expr = f"if(best.gain > own.gain AND ({is_larger} OR {is_sampled}), best.label, own.label) AS label"
    # Exact integer sums keep the modularity, and therefore the search, deterministic across runs.
    next_state, metrics = network.store_measured(
        best_moves.selectExpr(
            "id", "degree", label_expr, "inside", "own.volume AS old_volume"
        ),
        inside=F.sum("inside"),
        squares=F.expr("sum(cast(degree AS decimal(18)) * old_volume)"),
    )
    return (
        next_state.select("id", "degree", "label"),
        metrics["inside"] / total_degree - int(metrics["squares"]) / total_degree**2,
    )


def _move_vertices(edges: DataFrame, total_degree: int) -> tuple[DataFrame, float]:
    """Run the local moving phase for one level. Return the best `label` per `id` found and its modularity."""
    degrees = edges.groupBy("dst").agg(F.expr("sum(weight) AS dst_degree"))
    state = degrees.selectExpr("dst AS id", "dst_degree AS degree", "dst AS label")
    best_state = state
    best_modularity = -1.0
    n_stalled = 0
    with Network(lookup(edges, degrees, "dst")) as network:
        has_hubs = not network.edges.filter(f"dst_degree > {MAX_OFFERS}").isEmpty()
        for iteration in count():
            next_state, modularity = _sweep(
                network, state, total_degree, iteration, has_hubs
            )
            # Communities form slowly at first, so use a relative threshold while modularity is near zero.
            has_improved = modularity - best_modularity > min(
                MIN_MODULARITY_GAIN, abs(modularity) / 10
            )
            n_stalled = 0 if has_improved else n_stalled + 1
            if modularity > best_modularity:
                best_state, best_modularity = state, modularity
            if n_stalled == PATIENCE:
                return best_state.select("id", "label"), best_modularity
            state = next_state


def community_labels(pairs: DataFrame) -> DataFrame:
    """Return `id` and `label` for each vertex of the materialised, undirected `pairs`. Modularity is never negative."""
    total_degree = 2 * pairs.count()
    edges = to_bidirectional_edges(pairs).selectExpr("src", "dst", "1L AS weight")
    labels_by_level, modularity = [], -1.0
    while total_degree:
        labels, new_modularity = _move_vertices(edges, total_degree)
        labels_by_level.append(labels)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain < MIN_MODULARITY_GAIN:
            break
        contracted_edges = (
            with_endpoint_labels(edges, labels)
            .groupBy("src_label", "dst_label")
            .sum("weight")
        )
        edges = store(contracted_edges.toDF("src", "dst", "weight"))
    if modularity < 0:
        return store(weak_component_labels(pairs))
    return store(
        reduce(
            lambda coarser, finer: relabel(finer, coarser), reversed(labels_by_level)
        )
    )


def find_communities(pairs: DataFrame) -> DataFrame:
    """Return `id`, `n_neighbours`, `community` and `community_size` for each vertex. The result is deterministic."""
    pairs = store(pairs)
    return (
        count_neighbours(pairs)
        .join(with_group_id_and_size(community_labels(pairs), "community"), "id")
        .drop("label")
    )


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic communities of pages that link mostly to each other."""
    return find_communities(
        PageGraph.read(spark, data_dir).neighbour_pairs
    ).withColumnRenamed("id", "wid")
