"""Delta-based PageRank, iterated until it converges to a tolerance.

Every vertex starts with an increment of 0.15. In each superstep, a vertex whose increment exceeds the tolerance
distributes 85% of it equally over its outgoing edges; the sum a vertex receives is its next increment. Smaller
increments and those of dangling vertices are not propagated. A vertex's total is the sum of all its increments.

Edges are rows of `src` and `dst`. Duplicate rows count as parallel edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph.network import STEPS_PER_JOB, Network, Superstep
from knotwork.operators.keyed import lookup
from knotwork.scratch import store, store_measured
from knotwork.session import run_concurrently

INITIAL_INCREMENT = 0.15
DAMPING = 0.85
DEFAULT_TOLERANCE = 0.01

# An increment must exceed the tolerance by this margin, so that floating-point summation order cannot decide a tie.
MARGIN = 1e-12

# A vertex is active while its current or previous increment exceeds this fraction of the tolerance.
ACTIVE_SHARE = 0.5
# Switch to the active vertices' subgraph once it holds at most this fraction of the edges in use.
NARROWING_SHARE = 0.25

_EDGE_SHARE = f"{DAMPING}d / n_leaving"


def is_valid_tolerance(value: object) -> bool:
    """Return whether `value` is a positive number."""
    return isinstance(value, int | float) and not isinstance(value, bool) and value > 0


def validate_tolerance(value: float) -> float:
    if not is_valid_tolerance(value):
        raise ValueError(f"the tolerance must be a positive number, not {value!r}")
    return float(value)


def _propagation_step(tolerance: float, lanes: Sequence[str]) -> Superstep:
    """Build the PageRank superstep. `is_inside` marks the rows present at the start of a job."""
    send_condition = f"abs(increment) - double('{tolerance}') > {MARGIN}"
    aggregates = (
        f"sum(if(stays, 0, increment * ({_EDGE_SHARE}))) AS increment",
        f"sum(if(stays, total, increment * ({_EDGE_SHARE}))) AS total",
        f"sum(if(stays, sent + if({send_condition}, increment, 0), 0)) AS sent",
        "max(if(stays, last_step, last_step + 1)) AS last_step",
        "max(if(stays, abs(increment), 0)) AS recent",
        "any(stays AND is_inside) AS is_inside",
    )
    return Superstep(send_condition, aggregates, lanes)


def propagate_increments(
    network: Network,
    start: DataFrame,
    tolerance: float,
    lanes: Sequence[str] = (),
    leftover: float = 0.0,
) -> DataFrame:
    """Propagate the (possibly negative) `increment`s in `start` until the unsent residual is at most `leftover`.

    Return each vertex's `total`, the portion of it that was `sent`, and `last_step`, the last superstep in
    which it received an increment.

    Weight circulates among hubs and cycles long after the rest of the graph has converged. Each job therefore
    starts from the active vertices only, and later jobs scan only their outgoing edges. If a vertex outside that
    subgraph needs to send, the job is rerun on the full graph so that every vertex sends in the correct superstep.
    """
    step = _propagation_step(tolerance, lanes)
    is_active = (
        f"greatest(abs(increment), recent) > double('{ACTIVE_SHARE * tolerance}')"
    )
    metric_exprs = {
        "unsent": F.expr(
            f"coalesce(sum(if({step.sends} AND n_leaving > 0, abs(increment), 0)), 0)"
        ),
        "n_active_edges": F.expr(f"sum(if({is_active}, n_leaving, 0))"),
        "n_woken": F.expr(f"count_if(NOT is_inside AND (sent != 0 OR {step.sends}))"),
    }
    job_results = []
    subgraph = network
    n_steps = STEPS_PER_JOB
    state = start.selectExpr("*", "increment AS total", "0 AS last_step")
    with ExitStack() as subgraph_stack:
        while True:
            next_state = subgraph.advance(
                state.withColumns({"sent": F.lit(0.0), "is_inside": F.lit(True)}),
                step,
                n_steps,
            )
            job_result, metrics = subgraph.store_measured(
                subgraph.with_out_degree(next_state), **metric_exprs
            )
            if subgraph is not network and metrics["n_woken"]:
                subgraph = network
                continue
            job_results.append(job_result)
            if metrics["unsent"] <= leftover:
                break
            state_filter = is_active if subgraph is network else "is_inside"
            if metrics["n_active_edges"] <= NARROWING_SHARE * subgraph.n_edges:
                subgraph_stack.close()
                subgraph, state_filter = (
                    subgraph_stack.enter_context(
                        network.leaving(job_result.filter(is_active))
                    ),
                    is_active,
                )
            state = (
                job_result.filter(state_filter)
                .drop("n_leaving")
                .withColumn("total", F.lit(0.0))
            )
            max_remaining_steps = log(
                max(tolerance, leftover, MARGIN) / metrics["unsent"], DAMPING
            )
            n_steps = min(STEPS_PER_JOB, max(1, ceil(max_remaining_steps)))
    aggregates = (
        F.expr("sum(total) AS total"),
        F.expr("sum(sent) AS sent"),
        F.expr("max(last_step) AS last_step"),
    )
    return (
        reduce(DataFrame.unionByName, job_results)
        .groupBy("id", *network.layers, *lanes)
        .agg(*aggregates)
    )


def with_normalised_weights(totals: DataFrame) -> DataFrame:
    """Materialise `totals` and add `weight`: `total` normalised to a mean of 1."""
    table, metrics = store_measured(totals, mean=F.avg("total"))
    return table.withColumn(
        "weight", F.col("total") / F.lit(metrics["mean"]).cast("double")
    )


def _with_initial_increment(vertices: DataFrame) -> DataFrame:
    return vertices.withColumn("increment", F.lit(INITIAL_INCREMENT))


def pagerank_by_tolerance(
    edges: DataFrame, tolerances: Iterable[float]
) -> dict[float, DataFrame]:
    """Return the `propagate_increments` result with `weight` for each tolerance, preparing the edges only once."""
    tolerances = sorted({validate_tolerance(value) for value in tolerances})

    def compute_weights(network: Network, tolerance: float) -> DataFrame:
        initial_state = _with_initial_increment(network.vertices)
        if tolerance >= INITIAL_INCREMENT:
            return with_normalised_weights(
                initial_state.selectExpr(
                    "id", "increment AS total", "0d AS sent", "0 AS last_step"
                )
            )
        return with_normalised_weights(
            propagate_increments(network, initial_state, tolerance)
        )

    with Network(edges) as network:
        weights = run_concurrently(
            edges.sparkSession,
            *(partial(compute_weights, network, value) for value in tolerances),
        )
    return dict(zip(tolerances, weights, strict=True))


def initial_totals(edges: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Return `pagerank` with the unnormalised `total` (a warm start for `refine_totals`) and its `sent` portion."""
    return pagerank_by_tolerance(edges, [tolerance])[tolerance].drop("last_step")


def pagerank(edges: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Return `id` and PageRank `weight` for each vertex in `edges`. Weights are normalised to a mean of 1."""
    return initial_totals(edges, tolerance).select("id", "weight")


def max_residual(mass: float, max_error: float) -> float:
    """Return the residual bound that keeps the mean weight error within `max_error` for totals summing to `mass`.

    Unsent increments of total magnitude u would change the totals by at most u * 0.85 / 0.15, and normalising
    the totals at most doubles their relative error.
    """
    return max_error / 2 * mass * (1 - DAMPING) / DAMPING


def refine_totals(
    edges: DataFrame, previous_totals: DataFrame, max_error: float
) -> DataFrame:
    """Refine a previous graph's `total`s until the weights are, on average, within `max_error` of the fixed point.

    The initial increments are the signed residuals of the totals under the new edges, so errors from earlier
    runs do not accumulate.
    """
    residual_expr = f"{INITIAL_INCREMENT}d + sum(if(stays, -total, total * {_EDGE_SHARE})) AS increment"
    residual_step = Superstep(
        sends="total != 0", merge=(residual_expr, "sum(if(stays, total, 0)) AS total")
    )
    with Network(edges) as network:
        warm_start = network.vertices.join(
            previous_totals.select("id", "total"), "id", "left"
        ).fillna({"total": 0.0})
        mass_lower_bound = F.expr(
            f"sum(total + if(increment < 0, increment / {1 - DAMPING}, increment))"
        )
        state, metrics = network.store_measured(
            network.advance(warm_start, residual_step, 1),
            n=F.count("*"),
            mass=mass_lower_bound,
        )
        mass = max(metrics["mass"] or 0, INITIAL_INCREMENT * metrics["n"])
        corrections = propagate_increments(
            network,
            state.drop("total"),
            tolerance=0.0,
            leftover=max_residual(mass, max_error),
        )
    contributions = state.select("id", "total").union(corrections.select("id", "total"))
    return contributions.groupBy("id").agg(F.expr("sum(total) AS total"))


def pagerank_by_graph(
    edges: DataFrame, graph_col: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute PageRank in a single loop for multiple graphs, identified by the edge column `graph_col`."""
    tolerance = validate_tolerance(tolerance)
    with Network(edges, [graph_col]) as network:
        totals = store(
            propagate_increments(
                network, _with_initial_increment(network.vertices), tolerance
            )
        )
    means = totals.groupBy(graph_col).agg(F.expr("avg(total) AS mean"))
    return lookup(totals, means, graph_col).selectExpr(
        graph_col, "id", "total / mean AS weight"
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute personalised PageRank per `topic` from its distinct `id`s in `seeds`, ignoring IDs not in the graph.

    Each topic's weights sum to 1. Only the vertices that a topic reaches have a row, so the state scales with
    the seeds rather than with the cross product of topics and vertices.
    """
    tolerance = validate_tolerance(tolerance)
    with Network(edges) as network:
        initial_state = _with_initial_increment(
            seeds.join(network.vertices, "id", "semi")
        )
        totals = store(
            propagate_increments(network, initial_state, tolerance, ["topic"])
        )
    topic_masses = totals.groupBy("topic").agg(F.expr("sum(total) AS mass"))
    return lookup(totals, topic_masses, "topic").selectExpr(
        "topic", "id", "total / mass AS weight"
    )
