"""Detect likely duplicate items that have different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import text_at
from knotwork.functions.names import search_name
from knotwork.graph.components import with_group_id_and_size, weak_component_labels
from knotwork.operators.entities import label
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import DEFAULT_LANGUAGES, Languages, get_site_key
from knotwork.scratch import store


def duplicate_match_keys(languages: Languages = DEFAULT_LANGUAGES) -> Column:
    """Build `marks`, the match keys that should be unique per language: page title, and label plus description."""
    match_keys = []
    for language in languages:
        description = text_at(f"descriptions.{language}.value")
        match_keys.append(
            F.array(
                F.lit(language), text_at(f"sitelinks.{get_site_key(language)}.title")
            )
        )
        match_keys.append(
            F.array(
                F.lit(language), search_name(label(language)), search_name(description)
            )
        )
    return F.filter(
        F.array(*match_keys), lambda key: F.forall(key, lambda part: part != "")
    ).alias("marks")


def group_duplicates(items: DataFrame) -> DataFrame:
    """Return `id`, `group_id` and `group_size` for items transitively connected by shared match keys (`marks`).

    Items that share a key are linked to the minimum id rather than pairwise, so the number of edges stays
    linear even for a frequent key.
    """
    item_keys = store(items.selectExpr("id AS src", "explode(marks) AS mark"))
    min_ids = (
        item_keys.groupBy("mark")
        .agg(F.expr("min(src) AS dst"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    edges = (
        lookup(item_keys, min_ids, "mark", "inner")
        .filter("src != dst")
        .select("src", "dst")
        .distinct()
    )
    return with_group_id_and_size(
        store(weak_component_labels(edges)), "group"
    ).selectExpr("id", "group AS group_id", "group_size")


def duplicate_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: groups of items that share a page, or a label and description."""
    return group_duplicates(
        ItemGraph.read(spark, data_dir, duplicate_match_keys()).latest_items("marks")
    )
