"""Shortest-path distances from the most linked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.network import STEPS_PER_JOB, Network, Superstep
from knotwork.graph.pointers import follow_pointers
from knotwork.operators.keyed import lookup
from knotwork.operators.links import PageGraph
from knotwork.scratch import store

# Visited vertices keep their state. All shortest-path predecessors arrive in one superstep; record the lowest ID.
_BFS_STEP = Superstep(
    sends="is_new",
    merge=(
        "min(if(stays, hops, hops + 1)) AS hops",
        "if(any(stays), min(if(stays, previous, NULL)), min(id)) AS previous",
        "NOT any(stays) AS is_new",
    ),
    lanes=["landmark"],
)

# Shortcut edges vary in length, so a vertex may later be reached by a shorter path, which reactivates it.
_CANDIDATE_HOPS = "if(stays, hops, hops + length)"
_RELAX_STEP = Superstep(
    sends="is_new",
    merge=(
        f"min({_CANDIDATE_HOPS}) AS hops",
        f"min(struct({_CANDIDATE_HOPS}, if(stays, previous, via) AS previous)).previous AS previous",
        f"NOT min({_CANDIDATE_HOPS}) <=> min(if(stays, hops, NULL)) AS is_new",
    ),
)


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards while its predecessor is unique, spanning `length` edges with the last from `via`.

    A shortest path never backtracks, so bidirectional chains also count as unbranched. Pointer doubling
    takes a number of iterations logarithmic in the length of the longest chain.
    """
    predecessors = edges.groupBy("landmark", F.expr("dst AS src")).agg(
        F.expr("min(src) AS low"), F.expr("max(src) AS high"), F.expr("count(*) AS n")
    )
    pointers = (
        lookup(edges, predecessors.filter("n <= 2"), ["src", "landmark"], "inner")
        .withColumn("before", F.expr("array_except(array(low, high), array(dst))"))
        .filter("size(before) = 1")
        .selectExpr(
            "struct(landmark, src, dst) AS start",
            "struct(landmark, before[0] AS src, src AS dst) AS reached",
        )
    )
    paths = follow_pointers(store(pointers)).select(
        "start.*", "reached", "hops", "has_ended"
    )
    return (
        edges.join(paths, ["landmark", "src", "dst"], "left")
        .filter("has_ended IS NOT FALSE")
        .selectExpr(
            "landmark",
            "coalesce(reached.src, src)",
            "dst",
            "src",
            "int(coalesce(hops, 0) + 1)",
        )
        .toDF("landmark", "src", "dst", "via", "length")
    )


def _search_remainder(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Compute distances to the vertices not yet `visited` from each landmark, using only edges into those vertices.

    Each job advances only the frontier, then merges the result with the distances found so far.
    """
    distances = visited.filter("is_new")
    active_landmarks = F.lit(
        [row.landmark for row in distances.select("landmark").distinct().collect()]
    )
    landmark_edges = edges.withColumn(
        "landmark", F.explode(active_landmarks.cast("array<bigint>"))
    )
    remaining_edges = store(
        lookup(
            landmark_edges,
            visited.selectExpr("id AS dst", "landmark"),
            ["dst", "landmark"],
            "anti",
        )
    )
    with Network(
        _build_shortcut_edges(remaining_edges), layers=["landmark"]
    ) as network:
        while True:
            relaxed = network.advance(
                distances.filter("is_new"), _RELAX_STEP, STEPS_PER_JOB
            )
            candidates = relaxed.unionByName(
                distances.withColumn("is_new", F.lit(False))
            )
            shortest = candidates.groupBy("id", "landmark").agg(
                F.expr("min(hops) AS hops"),
                F.expr("min(struct(hops, previous)).previous AS previous"),
                F.expr("min(struct(hops, is_new)).is_new AS is_new"),
            )
            distances, metrics = network.store_measured(
                shortest, n_new=F.count_if("is_new")
            )
            if not metrics["n_new"]:
                return distances.filter(f"hops > {STEPS_PER_JOB}")


def landmark_distances(edges: DataFrame, n_landmarks: int = 3) -> DataFrame:
    """Return `hops` and the predecessor for each `id` reachable from the `n_landmarks` highest in-degree vertices.

    The first few BFS steps cover nearly all of a link graph, so the remaining long paths use a reduced edge set.
    """
    with Network(edges) as network:
        landmarks = (
            network.edges.groupBy("dst")
            .count()
            .orderBy(F.desc("count"), "dst")
            .limit(n_landmarks)
        )
        initial_state = landmarks.selectExpr(
            "dst AS landmark",
            "dst AS id",
            "0 AS hops",
            "NULL AS previous",
            "true AS is_new",
        )
        state = network.advance(initial_state, _BFS_STEP, STEPS_PER_JOB)
        distances, metrics = network.store_measured(state, n_new=F.count_if("is_new"))
    if metrics["n_new"]:
        distances = distances.unionByName(_search_remainder(network.edges, distances))
    return distances.select("landmark", "id", "hops", "previous")


def link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's distance in hops from each of the three most linked pages."""
    distances = landmark_distances(PageGraph.read(spark, data_dir).simple_edges)
    return distances.toDF("landmark", "wid", "hops", "previous_wid")
