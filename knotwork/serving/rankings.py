"""Rank items by weight: globally, within each class, and among each item's neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import facts
from knotwork.operators.entities import label
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup, add_running_totals, get_top_n_per_key
from knotwork.operators.weights import read_weighted_items
from knotwork.scratch import store, store_measured

# Weights are compared at this precision so that floating-point summation order cannot affect the ranking.
WEIGHT_DECIMALS = 6


def weight_desc_sort_keys(id_column: str = "id") -> list[Column]:
    """Return keys that, sorted ascending, order rows by descending `weight` and break ties by ID."""
    return [-F.round("weight", WEIGHT_DECIMALS), F.col(id_column)]


def rank_items(weighted_items: DataFrame) -> DataFrame:
    """Add each item's rank (`place`) and the `cumulative_share` of total weight up to and including that rank."""
    items, metrics = store_measured(weighted_items, total=F.sum("weight"))
    ranked = add_running_totals(
        items,
        [],
        weight_desc_sort_keys(),
        place=F.lit(1),
        running_weight=F.col("weight"),
    )
    share = F.least(F.col("running_weight") / metrics["total"], F.lit(1.0))
    return ranked.select(
        *weighted_items.columns, "place", share.alias("cumulative_share")
    )


def get_top_items_by_class(
    weighted_items: DataFrame, item_graph: ItemGraph, limit: int = 10
) -> DataFrame:
    """Return the top `limit` members of each class by weight, with the class label and weighted member count."""
    members = store(lookup(item_graph.memberships, weighted_items, "id", "inner"))
    class_sizes = members.groupBy("class_id").agg(F.expr("count(*) AS n_members"))
    classes = class_sizes.join(
        item_graph.latest_items("label_en").toDF("class_id", "class_label"),
        "class_id",
        "left",
    )
    return (
        get_top_n_per_key(members, "class_id", weight_desc_sort_keys(), limit)
        .join(classes, "class_id")
        .select(
            "class_id", "place", "class_label", "id", "title", "weight", "n_members"
        )
    )


def get_top_neighbours(
    weighted_items: DataFrame, item_graph: ItemGraph, limit: int = 10
) -> DataFrame:
    """Return each item's top `limit` neighbours by weight, with the relationship direction and properties."""
    bidirectional_edges = item_graph.relationships.filter("src != dest").selectExpr(
        "stack(2, src, dest, true, dest, src, false) AS (id, neighbour_id, is_out)",
        "property",
    )
    pairs = bidirectional_edges.groupBy("id", "neighbour_id").agg(
        F.expr(
            "CASE WHEN every(is_out) THEN 'out' WHEN any(is_out) THEN 'both' ELSE 'in' END AS direction"
        ),
        F.expr("array_join(sort_array(collect_set(property)), ',') AS properties"),
    )
    neighbours = lookup(
        pairs,
        weighted_items.selectExpr("id AS neighbour_id", "weight"),
        "neighbour_id",
        "inner",
    )
    top_neighbours = get_top_n_per_key(
        neighbours, "id", weight_desc_sort_keys("neighbour_id"), limit
    )
    return top_neighbours.join(item_graph.latest_items(), "id").selectExpr(
        "id",
        "place",
        "neighbour_id",
        "weight AS neighbour_weight",
        "direction",
        "properties",
    )


def item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items that have a page by page weight, with their cumulative share of the total."""
    weighted_items, _ = read_weighted_items(spark, data_dir)
    return rank_items(weighted_items)


def top_items_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by weight in each class."""
    weighted_items, item_graph = read_weighted_items(
        spark, data_dir, facts(), label("en")
    )
    return get_top_items_by_class(weighted_items, item_graph)


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten neighbours by weight, for its summary card."""
    weighted_items, item_graph = read_weighted_items(spark, data_dir, facts())
    return get_top_neighbours(weighted_items, item_graph)
