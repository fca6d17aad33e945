"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Each step is a minimum with
partial aggregation followed by a join that Spark can split, so the neighbours of a high-degree vertex are never
collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.corpus import materialise, materialise_with_metrics
from knotwork.operators.keyed import lookup


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each vertex `id`, the `lowest` id among it and its neighbours, and whether it is a star centre or leaf."""
    adjacency = edges.selectExpr(
        "inline(array(struct(high AS id, low AS other), struct(low AS id, high AS other)))"
    )
    return adjacency.groupBy("id").agg(
        F.expr("least(id, min(other)) AS lowest"),
        F.expr("min(other) > id OR min(other) = max(other) AS in_star"),
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each vertex's higher neighbours to the lowest id among the vertex and its neighbours."""
    return lookup(
        edges, neighbourhoods.selectExpr("id AS low", "lowest"), "low"
    ).selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to the lowest id among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup(edges, min_neighbours, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `id` and `component` (the lowest id in its component) for the vertices linked by a two-column edge list."""
    edges = materialise(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        neighbourhoods, metrics = materialise_with_metrics(
            _neighbourhoods(edges), unsettled=F.count_if(~F.col("in_star"))
        )
        if not metrics["unsettled"]:
            return neighbourhoods.selectExpr("id", "lowest AS component")
        edges = materialise(_small_star(_large_star(edges, neighbourhoods)))
