"""Pregel-style message passing over a fixed edge set, using repeated joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.scratch import store, store_measured
from knotwork.session import rebind_to_session, clone_session

# Number of supersteps run as one Spark job between state checkpoints.
STEPS_PER_JOB = 8

# Edges per partition: all cores are used once each has the lower number; the upper number caps partition size.
SMALL_GRAPH_EDGES = 25_000
LARGE_GRAPH_EDGES = 4_000_000

# A source above this out-degree is a hub, and its adjacency list is split into parts. The threshold rises for
# graphs large enough to have more than `MAX_HUBS` hubs, so that the hub table can always be broadcast.
MAX_LIST = 500_000
MAX_HUBS = 1_000_000

_LOOP_SETTINGS = {
    # AQE coalescing would break the co-partitioning of the state and the adjacency lists.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Reuse generated classes and Python workers across all supersteps and loops.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


@dataclass(frozen=True)
class Superstep:
    """One round of message passing over a state keyed by `id` and `lanes`. All fields are SQL expressions.

    Each row is always sent to its own vertex with `stays` set to true, and also along the outgoing edges if
    the `sends` predicate holds. The aggregates in `merge` combine the incoming messages into the new row.
    `lanes` are additional grouping keys that separate independent computations.
    """

    sends: str
    merge: Sequence[str]
    lanes: Sequence[str] = ()


class Network:
    """Context manager that caches edges (`src`, `dst` and any payload) as adjacency lists.

    Edges are shuffled once. A superstep explodes only the lists of sending vertices and shuffles only partially
    aggregated messages. The cache is backed by a materialised table, from which lost partitions are recomputed.
    `layers` are additional join keys shared by the edges and the state, allowing several graphs in one network.
    `store` executes the supersteps in a separate session tuned for iterative jobs.
    """

    def __init__(self, edges: DataFrame, layers: Sequence[str] = ()):
        self.edges, metrics = store_measured(edges, n_edges=F.count("*"))
        self.n_edges = metrics["n_edges"]
        self.vertices = self.edges.selectExpr(
            "explode(array(src, dst)) AS id", *layers
        ).distinct()
        self.layers = list(layers)
        self._source = ["id", *layers]
        self._hubs = self._find_hubs()
        self._keys = self._source if self._hubs is None else [*self._source, "part"]
        self._payload = [
            name for name in edges.columns if name not in ("src", "dst", *layers)
        ]

    def _find_hubs(self) -> DataFrame | None:
        """Return each hub with its `n_hub_edges` and adjacency list `n_parts`, or None if there are no hubs."""
        hub_threshold = max(MAX_LIST, ceil(self.n_edges / MAX_HUBS))
        if self.n_edges <= hub_threshold:
            return None
        out_degrees = self.edges.groupBy(F.expr("src AS id"), *self.layers).agg(
            F.expr("count(*) AS n_hub_edges")
        )
        high_degree = out_degrees.filter(f"n_hub_edges > {hub_threshold}").selectExpr(
            "*", f"ceil(n_hub_edges / {hub_threshold}) AS n_parts"
        )
        hubs, metrics = store_measured(high_degree, n_hubs=F.count("*"))
        return F.broadcast(hubs) if metrics["n_hubs"] else None

    def _gather_lists(self) -> DataFrame:
        """Build `routes` (adjacency list with a leading null for the self-message) and `n_leaving` per source and part."""
        edges = self.edges.withColumnRenamed("src", "id")
        out_degree_expr = "count(*)"
        if self._hubs is not None:
            # Salting by file and row index splits even duplicate edges, and is deterministic across task retries.
            salted = self.edges.selectExpr(
                "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
            )
            edges = salted.withColumnRenamed("src", "id").join(
                self._hubs, self._source, "left"
            )
            edges = edges.withColumn(
                "part", F.expr("coalesce(pmod(place, n_parts), 0)")
            )
            out_degree_expr = "coalesce(max(n_hub_edges), count(*))"
        edge_expr = (
            f"struct(dst, {', '.join(self._payload)})" if self._payload else "dst"
        )
        return (
            edges.repartition(*self._keys)
            .groupBy(*self._keys)
            .agg(
                F.expr(f"concat(array(NULL), collect_list({edge_expr})) AS routes"),
                F.expr(f"{out_degree_expr} AS n_leaving"),
            )
            .sortWithinPartitions(*self._keys)
        )

    def __enter__(self) -> Network:
        spark = self.edges.sparkSession
        n_active_cores = min(
            spark.sparkContext.defaultParallelism,
            ceil(self.n_edges / SMALL_GRAPH_EDGES),
        )
        n_partitions = max(2, n_active_cores, ceil(self.n_edges / LARGE_GRAPH_EDGES))
        self._session = clone_session(
            spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
        )
        self._lists = rebind_to_session(self._session, self._gather_lists()).persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._lists.unpersist()

    def leaving(self, state: DataFrame) -> Network:
        """Return a network containing only the outgoing edges of the vertices in `state`."""
        sources = state.selectExpr("id AS src", *self.layers)
        return Network(self.edges.join(sources, sources.columns, "semi"), self.layers)

    def store(self, state: DataFrame) -> DataFrame:
        """Execute the pending supersteps of `state` and materialise the result as an intermediate table."""
        return store(rebind_to_session(self._session, state), state.sparkSession)

    def store_measured(
        self, state: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialise `state` like `store`, and also return aggregate metrics of the result."""
        return store_measured(
            rebind_to_session(self._session, state), state.sparkSession, **aggregates
        )

    def with_out_degree(self, state: DataFrame) -> DataFrame:
        """Add `n_leaving`: the out-degree of each row's vertex, or null if it has no outgoing edges."""
        adjacency_lists = (
            self._lists if self._hubs is None else self._lists.filter("part = 0")
        )
        return state.join(
            adjacency_lists.select(*self._source, "n_leaving"), self._source, "left"
        )

    def messages(self, state: DataFrame, sends: str) -> DataFrame:
        """Emit a self-message (`stays`) for each row, plus one message per outgoing edge if `sends` holds.

        Messages include `dst`, `n_leaving` and the edge payload.
        """
        replicated = state
        if self._hubs is not None:
            parts_expr = f"explode(sequence(0, if(({sends}) AND n_parts IS NOT NULL, n_parts - 1, 0))) AS part"
            replicated = state.join(self._hubs, self._source, "left").selectExpr(
                "*", parts_expr
            )
        active_routes = f"if({sends}, routes, NULL)"
        explode_expr = (
            f"inline_outer({active_routes})"
            if self._payload
            else f"explode_outer({active_routes}) AS dst"
        )
        messages = replicated.join(self._lists, self._keys, "left").selectExpr(
            "*", explode_expr
        )
        if self._hubs is not None:
            messages = messages.filter("dst IS NOT NULL OR part = 0")
        return messages.selectExpr(
            "* EXCEPT (routes, dst)", "coalesce(dst, id) AS dst", "dst IS NULL AS stays"
        )

    def advance(self, state: DataFrame, step: Superstep, n_steps: int) -> DataFrame:
        """Return the state after `n_steps` supersteps."""
        group_keys = [F.expr(key) for key in ("dst AS id", *self.layers, *step.lanes)]
        aggregates = [F.expr(aggregate) for aggregate in step.merge]
        for _ in range(n_steps):
            state = (
                self.messages(state, step.sends).groupBy(*group_keys).agg(*aggregates)
            )
        return state
