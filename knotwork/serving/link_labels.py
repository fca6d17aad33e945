"""Index pages by the labels (anchor text) of their incoming links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import variant_as_text, value_at
from knotwork.functions.names import search_name
from knotwork.operators.keyed import lookup
from knotwork.operators.links import PageGraph
from knotwork.operators.pages import DEFAULT_WID


def link_labels() -> Column:
    """Return a `labels` array with each link's anchor text (null if missing), in the same order as `targets`."""
    links = value_at("links", "array<struct<label:variant>>")
    return F.transform(links, lambda link: variant_as_text(link["label"])).alias(
        "labels"
    )


def index_link_labels(graph: PageGraph) -> DataFrame:
    """Return link and page counts and the most frequent target per normalised label, ignoring targets with no ID."""
    label_counts = (
        graph.pages.selectExpr("inline(arrays_zip(targets, labels)) AS (title, label)")
        .filter("trim(label) != ''")
        .groupBy(search_name("label").alias("name"), "title")
        .agg(F.expr("count(*) AS n"))
    )
    return (
        lookup(
            label_counts, graph.titles.filter(f"wid != {DEFAULT_WID}"), "title", "inner"
        )
        .groupBy("name", "wid")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("name")
        .agg(
            F.expr("sum(n) AS n_links"),
            F.expr("count(*) AS n_pages"),
            F.expr("min(struct(-n, wid, n)) AS best"),
        )
        .selectExpr(
            "name",
            "n_links",
            "n_pages",
            "best.wid AS best_wid",
            "best.n / n_links AS best_share",
        )
    )


def link_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each anchor text to its most frequent target, so pages can be found by names that no alias covers."""
    return index_link_labels(PageGraph.read(spark, data_dir, link_labels()))
