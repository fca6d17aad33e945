"""Property usage statistics and inverse property detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import TRIPLE_COLUMNS, facts, read_relationships
from knotwork.operators.entities import label
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup, get_top_n_per_key
from knotwork.scratch import store

# Minimum fraction of a property's edges that a candidate must reverse to qualify as its inverse.
MIN_INVERSE_RATIO = 0.5


def compute_property_usage(graph: ItemGraph) -> DataFrame:
    """Return relationship and distinct endpoint counts, and the most frequent dest, per defined or used property."""
    source_stats = (
        graph.relationships.groupBy("property", "src")
        .agg(F.expr("min(dest) != max(dest) AS is_multi_valued"))
        .groupBy("property")
        .agg(
            F.expr("count(*) AS n_sources"),
            F.expr("count_if(is_multi_valued) AS n_multi_valued"),
        )
    )
    dest_stats = (
        graph.relationships.groupBy("property", "dest")
        .agg(F.expr("count(*) AS n"))
        .groupBy("property")
        .agg(
            F.expr("sum(n) AS n_relationships"),
            F.expr("count(*) AS n_dests"),
            F.expr("min(struct(-n, dest)).dest AS top_dest"),
        )
    )
    definitions = graph.latest_properties("label_en").selectExpr(
        "id AS property", "true AS described", "label_en"
    )
    count_columns = ["n_relationships", "n_sources", "n_dests", "n_multi_valued"]
    return (
        definitions.join(source_stats.join(dest_stats, "property"), "property", "full")
        .fillna(dict.fromkeys(count_columns, 0) | {"described": False})
        .select("property", "described", "label_en", *count_columns, "top_dest")
    )


def get_distinct_edges(relationships: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the relationships and materialise the result."""
    return store(relationships.filter("src != dest").distinct())


def count_inverse_edges(edges: DataFrame) -> DataFrame:
    """Count the distinct edges of `property` that have a reverse edge under `inverse`, as `n_mirrored`."""
    reversed_edges = edges.selectExpr(
        "dest AS src", "src AS dest", "property AS inverse"
    )
    reciprocal_edges = lookup(edges, reversed_edges, ["src", "dest"], "inner")
    return reciprocal_edges.groupBy("property", "inverse").agg(
        F.expr("count(*) AS n_mirrored")
    )


def find_inverse_properties(edges: DataFrame) -> DataFrame:
    """Return each property's candidate inverses, counting its distinct edges with and without a reverse edge."""
    totals = edges.groupBy("property").agg(F.expr("count(*) AS n_all"))
    return lookup(count_inverse_edges(edges), totals, "property").selectExpr(
        "property",
        "inverse",
        "n_mirrored",
        "n_all - n_mirrored AS n_unmirrored",
        "n_mirrored / n_all AS share",
    )


def find_missing_inverse_edges(
    edges: DataFrame, min_share: float = MIN_INVERSE_RATIO
) -> DataFrame:
    """Return the reverse edges implied by each property's best inverse that are missing from the distinct `edges`."""
    inverses = find_inverse_properties(edges).filter(F.col("share") >= min_share)
    best_inverses = get_top_n_per_key(
        inverses, "property", [F.desc("share"), "inverse"], 1
    )
    expected_edges = lookup(edges, best_inverses, "property", "inner").selectExpr(
        "dest AS src",
        "src AS dest",
        "inverse AS property",
        "property AS mirrored_property",
        "share",
    )
    return expected_edges.join(edges, list(TRIPLE_COLUMNS), "anti")


def property_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage statistics for each property, including unused and undefined properties."""
    return compute_property_usage(ItemGraph.read(spark, data_dir, facts(), label("en")))


def inverse_property_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate inverse property pairs and count their missing inverse relationships."""
    return find_inverse_properties(
        get_distinct_edges(read_relationships(spark, data_dir))
    )


def missing_mirror_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships needed to make properties with an inferred inverse traversable in both directions."""
    return find_missing_inverse_edges(
        get_distinct_edges(read_relationships(spark, data_dir))
    )
