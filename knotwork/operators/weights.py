"""PageRank weights for pages and items."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import (
    DEFAULT_TOLERANCE,
    pagerank,
    pagerank_by_tolerance,
    personalised_pagerank,
)
from knotwork.operators.claims import REALM, facts, related_by
from knotwork.operators.entities import title_key
from knotwork.operators.items import ItemGraph, read_graphs
from knotwork.operators.keyed import lookup
from knotwork.operators.links import PageGraph
from knotwork.operators.pages import DEFAULT_WID
from knotwork.scratch import store
from knotwork.session import run_concurrently

# Weight of pages and items with no edges. Unlike computed weights, it is not normalised.
DEFAULT_WEIGHT = 0.15

COMPARED_TOLERANCES = (0.15, 0.01, 0.0001)


def compute_vertex_weights(
    page_graph: PageGraph, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the `wid` and PageRank `weight` of every vertex in the page graph."""
    return pagerank(page_graph.edges, tolerance).withColumnRenamed("id", "wid")


def attach_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Left join `weights` on `wid` to add `weight` and `in_graph`. Unmatched rows get the default weight."""
    weight_columns = {
        "weight": F.coalesce("weight", F.lit(DEFAULT_WEIGHT)),
        "in_graph": F.isnotnull("weight"),
    }
    return lookup(df, weights, "wid").withColumns(weight_columns)


def compute_title_weights(
    page_graph: PageGraph, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return one row per `title` with its `wid` and `weight`."""
    return attach_weights(
        page_graph.titles, compute_vertex_weights(page_graph, tolerance)
    ).drop("in_graph")


def read_weighted_items(
    spark: SparkSession, data_dir: str, *fields: Column
) -> tuple[DataFrame, ItemGraph]:
    """Return the latest items joined to pages on English title (`id`, `title`, `wid`, `weight`), and the item graph.

    Weights for the archived pages are computed concurrently with entity parsing. Items keep their title key and `fields`.
    """
    title_weights, item_graph = run_concurrently(
        spark,
        lambda: compute_title_weights(PageGraph.read(spark, data_dir)),
        lambda: ItemGraph.read(spark, data_dir, title_key(), *fields),
    )
    return (
        item_graph.with_pages(title_weights).select("id", "title", "wid", "weight"),
        item_graph,
    )


def compare_tolerances(
    edges: DataFrame, tolerances: Sequence[float] = COMPARED_TOLERANCES
) -> DataFrame:
    """Return vertex weights per tolerance, with the iteration count and the ratio to the tightest tolerance's weight."""
    weights_by_tolerance = pagerank_by_tolerance(edges, tolerances)
    runs = [
        df.withColumns(
            {
                "tolerance": F.lit(tolerance),
                "n_steps": F.lit(df.agg(F.max("last_step")).first()[0]),
            }
        )
        for tolerance, df in weights_by_tolerance.items()
    ]
    ratio_expr = (
        "weight / min_by(weight, tolerance) OVER (PARTITION BY id) AS ratio_to_finest"
    )
    all_runs = reduce(DataFrame.union, runs)
    return all_runs.selectExpr(
        "tolerance", "id AS wid", "weight", "int(n_steps) AS n_rounds", ratio_expr
    )


def compute_relationship_weights(
    item_graph: ItemGraph, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute a weight for every item and relationship endpoint, treating each relationship as one edge."""
    edges = item_graph.relationships.selectExpr("src", "dest AS dst")
    items = item_graph.latest_items().withColumn("is_item", F.lit(True))
    return (
        pagerank(edges, tolerance)
        .join(items, "id", "full")
        .selectExpr(
            "id",
            f"coalesce(weight, {DEFAULT_WEIGHT}d) AS weight",
            "weight IS NOT NULL AS in_graph",
            "is_item IS NOT NULL AS is_item",
        )
    )


def compute_topic_weights(
    page_graph: PageGraph, item_graph: ItemGraph, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute personalised PageRank per realm, seeded with the pages of that realm's items."""
    item_topics = related_by(item_graph.relationships, REALM).toDF("id", "topic")
    topic_pages = lookup(
        item_topics,
        item_graph.with_pages(page_graph.titles).filter(f"wid != {DEFAULT_WID}"),
        "id",
        "inner",
    )
    seeds = store(topic_pages.selectExpr("topic", "wid AS id").distinct())
    return (
        personalised_pagerank(page_graph.edges, seeds, tolerance)
        .join(seeds.withColumn("is_home", F.lit(True)), ["topic", "id"], "left")
        .selectExpr("topic", "id AS wid", "weight", "is_home IS NOT NULL AS is_home")
    )


def page_weights(
    spark: SparkSession, data_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the PageRank weight of every vertex in the page graph."""
    return compute_vertex_weights(PageGraph.read(spark, data_dir), tolerance)


def weighted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page line with its weight. Pages outside the graph get the default weight."""
    graph = PageGraph.read(spark, data_dir)
    return attach_weights(graph.pages, compute_vertex_weights(graph)).select(
        "line_no", "wid", "title", "weight", "in_graph"
    )


def page_weights_by_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page weights and iteration counts across convergence tolerances."""
    return compare_tolerances(PageGraph.read(spark, data_dir).edges)


def relationship_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item weights from the relationship graph, including items without an English page."""
    return compute_relationship_weights(ItemGraph.read(spark, data_dir, facts()))


def topic_page_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return personalised page weights per realm, for audience-specific rankings."""
    return compute_topic_weights(*read_graphs(spark, data_dir, facts()))
