"""Relationship triples for serving: enriched with labels, or filtered to best-rank statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import (
    TRIPLE_COLUMNS,
    fact_fields,
    facts,
    points_to_item,
    relationships,
    statement_lists,
)
from knotwork.operators.entities import label
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import DEFAULT_LANGUAGES, Languages
from knotwork.scratch import new_folder
from knotwork.sinks.folders import write_json


def first_label(languages: Languages = DEFAULT_LANGUAGES) -> Column:
    """Build the `label` column from the entity's first non-null label, in `languages` order."""
    return F.coalesce(*map(label, languages)).alias("label")


def label_relationships(items: ItemGraph) -> DataFrame:
    """Count statements per distinct relationship and left join the source, property and destination labels."""
    triples = items.relationships.groupBy(*TRIPLE_COLUMNS).agg(
        F.expr("count(*) AS n_statements")
    )
    item_labels = items.latest_items("label")
    property_labels = items.latest_properties("label")
    for join_key, labels in (
        ("src", item_labels),
        ("property", property_labels),
        ("dest", item_labels),
    ):
        triples = lookup(triples, labels.toDF(join_key, f"{join_key}_label"), join_key)
    return triples.select(
        *TRIPLE_COLUMNS, "n_statements", "src_label", "property_label", "dest_label"
    )


def best_rank_facts() -> Column:
    """Build the `facts` column from each list's preferred statements, falling back to its non-deprecated ones."""

    def has_rank(statement: Column, rank: str) -> Column:
        return statement["rank"].eqNullSafe(rank)

    def filter_best_rank(statements: Column) -> Column:
        preferred = F.filter(
            statements, lambda statement: has_rank(statement, "preferred")
        )
        non_deprecated = F.filter(
            statements, lambda statement: ~has_rank(statement, "deprecated")
        )
        return F.when(F.size(preferred) > 0, preferred).otherwise(non_deprecated)

    def build_fact(statement: Column) -> Column:
        return F.struct(
            *fact_fields(statement), has_rank(statement, "preferred").alias("preferred")
        )

    best_statements = F.flatten(F.transform(statement_lists(), filter_best_rank))
    return F.transform(F.filter(best_statements, points_to_item), build_fact).alias(
        "facts"
    )


def get_best_rank_relationships(items: ItemGraph) -> DataFrame:
    """Return the distinct relationships in the `best_rank_facts` of the latest items."""
    aggregations = F.expr("count(*) AS n_statements"), F.expr(
        "any(preferred) AS preferred"
    )
    return (
        relationships(items.latest_items("facts"))
        .groupBy(*TRIPLE_COLUMNS)
        .agg(*aggregations)
    )


def labelled_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relationship triples with English labels, falling back to Chinese."""
    return label_relationships(ItemGraph.read(spark, data_dir, facts(), first_label()))


def best_rank_relationships(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export best-rank relationships: preferred ones where any exist, otherwise all non-deprecated ones."""
    items = ItemGraph.read(spark, data_dir, best_rank_facts())
    return write_json(
        get_best_rank_relationships(items), folder or new_folder(spark, "best-rank")
    )
