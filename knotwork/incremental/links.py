"""Incremental maintenance of the resolved links between current pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.incremental.table import KeyedTable
from knotwork.operators.keyed import lookup
from knotwork.operators.pages import DEFAULT_WID, build_title_lookup
from knotwork.scratch import store


def _aggregate_links(pages: DataFrame) -> DataFrame:
    """Compute `n_links` per (`src`, `target`) pair and its `share` of the page's outgoing links."""
    links = pages.selectExpr(
        "explode(targets) AS target", "wid AS src", "size(targets) AS n_leaving"
    )
    link_counts = links.groupBy("target", "src", "n_leaving").agg(
        F.expr("count(*) AS n_links")
    )
    return link_counts.selectExpr(
        "target", "src", "n_links", "n_links / n_leaving AS share"
    )


def _resolve_targets(links: DataFrame, page_titles: DataFrame) -> DataFrame:
    """Add `dst`, the page id that `target` resolves to in `page_titles`, or 0 if there is no match."""
    title_lookup = build_title_lookup(page_titles).selectExpr(
        "title AS target", "wid AS dst"
    )
    return lookup(links, title_lookup, "target").fillna({"dst": DEFAULT_WID})


class StoredLinks:
    """Two tables clustered by title: the pages that have each title, and the links that target it.

    Input pages must be in the format returned by `revisions.active_pages`, with one row per `wid`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.claims = KeyedTable(spark, f"{folder}/claims", ["title", "wid"])
        self.table = KeyedTable(spark, f"{folder}/table", ["target", "src"])

    def load(self, batch_id: int, pages: DataFrame) -> None:
        self.claims.commit(batch_id, pages.drop("targets"))
        self.table.commit(batch_id, _resolve_targets(_aggregate_links(pages), pages))

    def update(self, batch_id: int, old: DataFrame, new: DataFrame) -> DataFrame:
        """Replace the `old` pages with `new`, and return the links removed (`sign` -1) and added (`sign` 1).

        Only links from these pages, and links to titles that now map to a different page, are re-resolved.
        """
        self.claims.commit(batch_id, new.drop("targets"), removed=old)
        titles = old.select("title").union(new.select("title"))
        before, after = (
            build_title_lookup(self.claims.read(cutoff, titles)).drop("n_pages")
            for cutoff in (batch_id, batch_id + 1)
        )
        remapped_titles = store(
            before.union(after)
            .groupBy("title", "wid")
            .count()
            .filter("count = 1")
            .select("title")
        )
        affected_links = self.table.read(batch_id, remapped_titles.toDF("target")).join(
            old.selectExpr("wid AS src"), "src", "anti"
        )
        affected_links = store(affected_links.drop("dst"))

        def build_signed_links(pages: DataFrame, cutoff: int, sign: int) -> DataFrame:
            links = _aggregate_links(pages).unionByName(affected_links)
            page_titles = self.claims.read(cutoff, links.selectExpr("target AS title"))
            return _resolve_targets(links, page_titles).withColumn("sign", F.lit(sign))

        changes = store(
            build_signed_links(old, batch_id, -1).union(
                build_signed_links(new, batch_id + 1, 1)
            )
        )
        self.table.commit(
            batch_id,
            changes.filter("sign > 0").drop("sign"),
            removed=changes.filter("sign < 0"),
        )
        return changes

    def edges(self, before: int) -> DataFrame:
        """Return the `src` and `dst` of every link, including duplicates."""
        return self.table.read(before).selectExpr(
            "src", "explode(array_repeat(dst, int(n_links))) AS dst"
        )
