"""Audit the join between items and pages for unmatched rows and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.names import base_name
from knotwork.operators.claims import facts
from knotwork.operators.entities import has_link, item_title_keys, label, title_key
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.pages import read_pages, build_title_lookup


def find_key_conflicts(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Find keys that appear on multiple lines and count the distinct values each maps to, which should be one."""
    alias_clause = "AS (key_kind, key_value, partner)"
    page_keys = f"stack(2, 'page_wid', string(wid), title, 'page_title', title, string(wid)) {alias_clause}"
    item_keys = f"stack(2, 'item_id', id, title_key, 'item_title', nullif(title_key, ''), id) {alias_clause}"
    return (
        pages.selectExpr("line_no", page_keys)
        .union(items.selectExpr("line_no", item_keys))
        .filter("key_value IS NOT NULL")
        .groupBy("key_kind", "key_value")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT partner) AS n_partners"),
            F.expr("min(line_no) AS first_line_no"),
            F.expr("max(line_no) AS last_line_no"),
        )
        .filter("n_lines > 1")
    )


def audit_title_match(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Count the page rows, item rows and join output rows per title, without running the join."""
    all_titles = pages.selectExpr("title", "true AS is_page").union(
        items.selectExpr("title_key", "false")
    )
    status = """
        CASE WHEN n_items = 0 THEN 'page_only'
             WHEN n_pages = 0 THEN 'item_only'
             WHEN n_pages = 1 AND n_items = 1 THEN 'matched'
             ELSE 'multiplied' END
    """
    return (
        all_titles.groupBy("title")
        .agg(
            F.expr("count_if(is_page) AS n_pages"),
            F.expr("count_if(NOT is_page) AS n_items"),
        )
        .selectExpr("*", "n_pages * n_items AS n_exported", f"{status} AS status")
    )


def _filter_unique_base_names(df: DataFrame, text_col: str) -> DataFrame:
    """Keep rows whose `text_col` has a unique, non-empty base name, and add it as `name`."""
    return (
        df.groupBy(base_name(text_col).alias("name"))
        .agg(F.expr("count(*) AS n_rows"), F.first(F.struct(*df.columns)).alias("row"))
        .filter("n_rows = 1 AND name != ''")
        .select("name", "row.*")
    )


def suggest_sitelinks(titles: DataFrame, items: ItemGraph) -> DataFrame:
    """Match items without an English title to unlinked page titles, on base names that are unique on both sides."""
    latest_items = items.latest_items("title_key", "label_en")
    unlinked_items = latest_items.filter(
        "title_key = '' AND label_en IS NOT NULL"
    ).selectExpr("id", "label_en AS label")
    linked_titles = (
        latest_items.filter("title_key != ''")
        .selectExpr("title_key AS title")
        .distinct()
    )
    unlinked_titles = titles.select("title", "wid").join(linked_titles, "title", "anti")
    return (
        _filter_unique_base_names(unlinked_items, "label")
        .join(_filter_unique_base_names(unlinked_titles, "title"), "name")
        .drop("name")
    )


def find_dangling_ends(pages: DataFrame, items: ItemGraph) -> DataFrame:
    """Find relationship endpoints that are missing from the exported items, with the reason for each."""
    titles = pages.selectExpr("title AS title_key", "true AS has_page").distinct()
    item_status = (
        lookup(items.item_lines.filter("id IS NOT NULL"), titles, "title_key")
        .groupBy("id")
        .agg(
            F.expr("any(has_link AND has_page) AS is_exported"),
            F.expr("any(title_key != '') AS has_title"),
        )
    )
    endpoints = (
        items.relationships.selectExpr(
            "stack(2, src, true, dest, false) AS (id, is_src)"
        )
        .groupBy("id")
        .agg(
            F.expr("count_if(is_src) AS n_as_src"),
            F.expr("count_if(NOT is_src) AS n_as_dest"),
        )
    )
    reason = "CASE WHEN has_title THEN 'no_page' WHEN NOT has_title THEN 'no_english_title' ELSE 'no_item' END"
    return (
        endpoints.join(item_status, "id", "left")
        .filter("is_exported IS NOT TRUE")
        .selectExpr("id", f"{reason} AS reason", "n_as_src", "n_as_dest")
    )


def dump_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate page ids, titles and item ids, which would merge vertices or duplicate exported items."""
    return find_key_conflicts(
        read_pages(spark, data_dir), item_title_keys(spark, data_dir)
    )


def item_page_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per title, which pages and items the title join drops or duplicates."""
    return audit_title_match(
        read_pages(spark, data_dir), item_title_keys(spark, data_dir)
    )


def sitelink_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pages for items without an English title, so that those items can be weighted and exported."""
    items = ItemGraph.read(spark, data_dir, title_key(), label("en"))
    return suggest_sitelinks(build_title_lookup(read_pages(spark, data_dir)), items)


def dangling_relationship_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report relationship endpoints that a graph store could not load because no exported item has their id."""
    items = ItemGraph.read(spark, data_dir, has_link(), title_key(), facts())
    return find_dangling_ends(read_pages(spark, data_dir), items)
