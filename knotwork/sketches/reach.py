"""Estimate how many pages can reach a page within a few hops, based on HyperANF (Boldi, Rosa and Vigna)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.network import Network, Superstep
from knotwork.operators.links import PageGraph

# 2^9 registers give a standard error of 4.6%, using about half a kilobyte per page.
SKETCH_BITS = 9

_MERGE_SKETCHES_STEP = Superstep(
    sends="true",
    merge=(
        "hll_union_agg(sketch) AS sketch",
        "array_append(first(reach) FILTER (WHERE stays), hll_sketch_estimate(hll_union_agg(sketch))) AS reach",
    ),
)


def estimate_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Estimate `reach_<n>` for each `id`: the number of vertices that reach it within n hops, including itself.

    Each vertex keeps a sketch of the vertices that reach it and merges the sketches of its in-neighbours.
    This avoids materialising the sets themselves, which quickly grow to cover most of the graph.
    """
    with Network(edges) as network:
        initial = network.vertices.groupBy("id").agg(
            F.expr(f"hll_sketch_agg(id, {SKETCH_BITS}) AS sketch")
        )
        propagated = network.advance(
            initial.selectExpr("*", "array(1L) AS reach"),
            _MERGE_SKETCHES_STEP,
            max_hops,
        )
        running_maxes = [
            f"array_max(slice(reach, 1, {hops + 1})) AS reach_{hops}"
            for hops in range(1, max_hops + 1)
        ]
        return network.store(propagated.selectExpr("id", *running_maxes))


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages reach each page within one, two and three hops, as a secondary prominence metric."""
    return estimate_reach(PageGraph.read(spark, data_dir).page_edges).withColumnRenamed(
        "id", "wid"
    )
