"""Break down each page's PageRank weight by source page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import DAMPING, DEFAULT_TOLERANCE, initial_totals
from knotwork.operators.keyed import lookup, add_running_totals
from knotwork.operators.links import PageGraph
from knotwork.scratch import store
from knotwork.serving.rankings import WEIGHT_DECIMALS


def compute_weight_contributions(
    edges: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each distinct edge's `contribution` to its destination's weight, with its `share` and rank (`place`).

    A source distributes weight in the same proportions in every iteration, so one sum per vertex gives the flow
    along all its edges. Ranking the sources of a high in-degree vertex is spread across many tasks.
    """
    edges = store(edges)
    totals = initial_totals(edges, tolerance)
    out_degrees = edges.groupBy(F.expr("src AS id")).agg(
        F.expr("count(*) AS n_leaving")
    )
    flow_expr = f"{DAMPING}d * sent / n_leaving * weight / total AS flow"
    flow_per_link = totals.join(out_degrees, "id").selectExpr("id AS src", flow_expr)
    edge_flows = lookup(
        edges.groupBy("src", "dst").agg(F.expr("count(*) AS n_links")),
        flow_per_link,
        "src",
    )
    contributions = lookup(
        edge_flows, totals.selectExpr("id AS dst", "weight"), "dst"
    ).selectExpr(
        "dst AS wid",
        "src AS source_wid",
        "n_links * flow AS contribution",
        "n_links * flow / weight AS share",
    )
    sort_keys = [-F.round("contribution", WEIGHT_DECIMALS), "source_wid"]
    ranked = add_running_totals(store(contributions), "wid", sort_keys, place=F.lit(1))
    return ranked.select(*contributions.columns, "place")


def weight_sources(
    spark: SparkSession, data_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each linking page's weight contribution, to debug unexpected ranks or ones dominated by one source."""
    return compute_weight_contributions(
        PageGraph.read(spark, data_dir).edges, tolerance
    )
