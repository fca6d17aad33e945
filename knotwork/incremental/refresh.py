"""Refresh the weighted items table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import DEFAULT_TOLERANCE, pagerank_by_graph
from knotwork.incremental.revisions import (
    entity_revisions,
    active_pages,
    latest_versions,
    page_revisions,
    initial_pages,
)
from knotwork.incremental.table import KeyedTable
from knotwork.operators.entities import parse_entities, title_key
from knotwork.operators.keyed import get_latest_per_key, lookup
from knotwork.operators.links import PageGraph
from knotwork.operators.weights import attach_weights
from knotwork.scratch import new_folder, store
from knotwork.session import run_concurrently
from knotwork.sources.tables import read_lines


def compute_weights_before_and_after(
    page_lines: DataFrame,
    entity_lines: DataFrame,
    page_edits: DataFrame,
    entity_edits: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted items (`id`, `title`, `wid`, `weight`) before and after applying all edits to the dumps.

    A new or moved title changes edges across the graph, so all links and weights are recomputed. Each input is
    parsed once, and both graphs share one PageRank loop.
    """
    old_pages, entities, page_changes, entity_changes = run_concurrently(
        page_lines.sparkSession,
        lambda: PageGraph.parse(page_lines),
        lambda: store(
            parse_entities(entity_lines)
            .dropna(subset="id")
            .select("id", "line_no", "route", title_key())
        ),
        lambda: store(page_revisions(page_edits)),
        lambda: store(entity_revisions(entity_edits, F.col("route"), title_key())),
    )
    new_pages = PageGraph(
        store(
            active_pages(
                latest_versions(initial_pages(old_pages.pages), page_changes, "wid")
            )
        )
    )
    old_items = get_latest_per_key(entities.filter("route = 'item'"), "id", "line_no")
    new_items = latest_versions(
        get_latest_per_key(entities, "id", "line_no"), entity_changes, "id"
    ).filter("route = 'item'")

    edges = old_pages.edges.selectExpr("*", "false AS is_new").union(
        new_pages.edges.selectExpr("*", "true")
    )
    weights = pagerank_by_graph(edges, "is_new", tolerance)

    def attach_item_weights(
        items: DataFrame, pages: PageGraph, is_new: bool
    ) -> DataFrame:
        graph_weights = weights.filter(F.col("is_new") == is_new).selectExpr(
            "id AS wid", "weight"
        )
        item_titles = items.filter("title_key != ''").selectExpr(
            "id", "title_key AS title"
        )
        return lookup(
            item_titles, attach_weights(pages.titles, graph_weights), "title", "inner"
        ).drop("in_graph")

    return attach_item_weights(old_items, old_pages, is_new=False), attach_item_weights(
        new_items, new_pages, is_new=True
    )


def synchronise(table: KeyedTable, source: DataFrame) -> None:
    """Commit, as one batch, only the inserts, updates and deletes needed to make the table match `source`."""
    stored, source = table.read(), store(source)
    upserts = source.join(stored, source.columns, "anti")
    deletes = stored.join(source, table.keys, "anti")
    table.commit(table.next_batch(), upserts, deletes)


def compare_items(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each id in either table as added, removed, relinked to another page, or kept."""
    change_expr = """
        CASE WHEN old_wid IS NULL THEN 'added'
             WHEN new_wid IS NULL THEN 'removed'
             WHEN old_wid != new_wid THEN 'relinked'
             ELSE 'kept' END
    """
    return (
        old.selectExpr("id", "wid AS old_wid", "weight AS old_weight")
        .join(
            new.selectExpr("id", "wid AS new_wid", "weight AS new_weight"), "id", "full"
        )
        .selectExpr(
            "id",
            f"{change_expr} AS change",
            "old_wid",
            "new_wid",
            "old_weight",
            "new_weight",
        )
    )


def item_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the dump's weighted items, refresh the table from both edit feeds, and report what changed."""
    inputs = (
        read_lines(spark, data_dir, name)
        for name in ("page_dump", "entity_dump", "page_edits", "entity_edits")
    )
    old_items, new_items = compute_weights_before_and_after(*inputs)
    table = KeyedTable(spark, folder or new_folder(spark, "weighted-items"), ["id"])
    table.commit(0, old_items)
    synchronise(table, new_items)
    return compare_items(table.read(before=1), table.read())
