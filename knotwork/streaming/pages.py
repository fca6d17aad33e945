"""Incrementally maintain link counts and page weights from the page edit feed."""

from __future__ import annotations

from abc import abstractmethod
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import (
    DAMPING,
    INITIAL_INCREMENT,
    max_residual,
    initial_totals,
    refine_totals,
    with_normalised_weights,
)
from knotwork.incremental.links import StoredLinks
from knotwork.incremental.revisions import active_pages
from knotwork.incremental.snapshots import DUMP_BATCH, PageSnapshot
from knotwork.incremental.table import KeyedTable, add_to_totals
from knotwork.operators.keyed import lookup
from knotwork.scratch import new_folder, scratch_scope, store, store_measured
from knotwork.session import create_literal_table
from knotwork.sources.tables import read_lines
from knotwork.streaming.job import StreamJob

# Maximum mean error of the maintained weights compared with fully converged weights.
DEFAULT_MAX_ERROR = 0.02


class IncrementalPageJob(StreamJob):
    """Base class for jobs that maintain a page snapshot and one table derived from it."""

    inputs = ("page_edits",)
    key: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = PageSnapshot(spark, f"{folder}/pages")
        self.table = KeyedTable(spark, f"{folder}/table", [self.key])

    def start_from(self, dump_lines: DataFrame) -> IncrementalPageJob:
        """Bootstrap both tables from a dump, unless they are already loaded."""
        self.pages.load(dump_lines)
        if not self.table.has(DUMP_BATCH):
            with scratch_scope(self.spark):
                self.table.commit(
                    DUMP_BATCH,
                    self.first_rows(self.pages.table.read(before=DUMP_BATCH + 1)),
                )
        return self

    def transform(self, edits: DataFrame) -> DataFrame:
        return self.pages.versions_of_edits(edits)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pages.merge(batch_id, batch_df)
        if not self.table.has(batch_id):
            self.update(batch_df.select("wid"), batch_id)

    @abstractmethod
    def first_rows(self, pages: DataFrame) -> DataFrame:
        """Compute the initial derived table from the dump's pages."""

    @abstractmethod
    def update(self, page_ids: DataFrame, batch_id: int) -> None:
        """Commit a batch to the derived table. `page_ids` holds the `wid` of each page that may have changed."""


class LinkCounts(IncrementalPageJob):
    """Link and source page counts per target. Each batch adds its pages' new links and subtracts their old ones."""

    key = "target"

    @staticmethod
    def _count(pages: DataFrame) -> DataFrame:
        """Sum `sign` per target, once per link (`n_links`) and once per source page (`n_sources`)."""
        target_lists = pages.selectExpr(
            "stack(2, targets, sign, 0, array_distinct(targets), 0, sign) AS (list, links, pages)"
        )
        return (
            target_lists.withColumn("target", F.explode("list"))
            .groupBy("target")
            .agg(F.expr("sum(links) AS n_links"), F.expr("sum(pages) AS n_sources"))
        )

    def first_rows(self, pages: DataFrame) -> DataFrame:
        return self._count(pages.selectExpr("targets", "1 AS sign")).selectExpr(
            "*", "n_links AS n_links_before"
        )

    def update(self, page_ids: DataFrame, batch_id: int) -> None:
        old_pages = self.pages.table.read(
            before=batch_id, matching=page_ids
        ).selectExpr("targets", "-1 AS sign")
        new_pages = self.pages.table.read(
            before=batch_id + 1, matching=page_ids
        ).selectExpr("targets", "1 AS sign")
        deltas = store(
            self._count(old_pages.union(new_pages)).filter(
                "n_links != 0 OR n_sources != 0"
            )
        )
        add_to_totals(
            self.table, batch_id, deltas.selectExpr("*", "0L AS n_links_before")
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("n_links > 0 OR n_links_before > 0")


class PageWeights(IncrementalPageJob):
    """Incremental PageRank weights for all vertices, computed from stored links and rank totals.

    Each batch moves the rank contributions of changed links from their old endpoints to their new ones, leaving
    other vertices untouched. Further propagation is deferred, and a ledger tracks the accumulated residual (`owed`).
    Totals are refined over all stored links only when the residual could violate `max_error`; refinement at
    least halves the residual.
    """

    key = "id"

    def __init__(
        self, spark: SparkSession, folder: str, max_error: float = DEFAULT_MAX_ERROR
    ):
        super().__init__(spark, folder)
        self.max_error = max_error
        self.links = StoredLinks(spark, f"{folder}/links")
        self.ledger = KeyedTable(spark, f"{folder}/ledger", ["mass"])

    @staticmethod
    def _with_ends(totals: DataFrame, edges: DataFrame) -> DataFrame:
        """Return `id`, `total` and `n_ends` (in-degree plus out-degree), dropping isolated vertices."""
        degrees = (
            edges.selectExpr("explode(array(src, dst)) AS id")
            .groupBy("id")
            .agg(F.expr("count(*) AS n_ends"))
        )
        return totals.select("id", "total").join(degrees, "id")

    def first_rows(self, pages: DataFrame) -> DataFrame:
        self.links.load(DUMP_BATCH, active_pages(pages))
        # The residual left by the initial run's tolerance is unknown, so force a refinement in the first batch.
        self._note(DUMP_BATCH, mass=0.0, owed=inf)
        edges = self.links.edges(before=DUMP_BATCH + 1)
        return self._with_ends(initial_totals(edges), edges)

    def _note(self, batch_id: int, mass: float, owed: float) -> None:
        self.ledger.replace(
            batch_id,
            create_literal_table(
                self.spark, [(mass, owed)], "mass double, owed double"
            ),
        )

    def _moved(self, link_changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the endpoints of changed links with their updated `total` and `n_ends`, and rank delta (`gain`)."""
        endpoints = link_changes.selectExpr("explode(array(src, dst)) AS id")
        previous_totals = store(self.table.read(before=batch_id, matching=endpoints))
        contribution_expr = f"sign * share * {DAMPING}d * coalesce(total, 0)"
        deltas = (
            lookup(link_changes, previous_totals.withColumnRenamed("id", "src"), "src")
            .selectExpr(
                f"stack(2, src, 0d, dst, {contribution_expr}) AS (id, gain)",
                "sign * n_links AS n_more",
            )
            .groupBy("id")
            .agg(F.expr("sum(gain) AS gain"), F.expr("sum(n_more) AS n_more"))
        )
        return (
            deltas.join(previous_totals, "id", "left")
            .withColumn(
                "gain", F.expr(f"gain + if(total IS NULL, {INITIAL_INCREMENT}d, 0)")
            )
            .selectExpr(
                "id",
                "coalesce(total, 0) + gain AS total",
                "coalesce(n_ends, 0) + n_more AS n_ends",
                "gain",
            )
        )

    def update(self, page_ids: DataFrame, batch_id: int) -> None:
        old_pages, new_pages = (
            store(active_pages(self.pages.table.read(before, page_ids)))
            for before in (batch_id, batch_id + 1)
        )
        updated_vertices, deltas = store_measured(
            self._moved(self.links.update(batch_id, old_pages, new_pages), batch_id),
            mass=F.expr("coalesce(sum(gain - if(n_ends = 0, total, 0)), 0)"),
            owed=F.expr("coalesce(sum(if(n_ends = 0, 0, abs(gain))), 0)"),
        )
        mass, residual = (
            value + deltas[name]
            for name, value in self.ledger.read(before=batch_id)
            .first()
            .asDict()
            .items()
        )
        if residual <= max_residual(mass, self.max_error):
            self._note(batch_id, mass, residual)
            self.table.commit(
                batch_id,
                updated_vertices.filter("n_ends > 0").drop("gain"),
                removed=updated_vertices.filter("n_ends = 0"),
            )
        else:
            self._correct(batch_id)

    def _correct(self, batch_id: int) -> None:
        edges = store(self.links.edges(before=batch_id + 1))
        target_error = self.max_error / 2
        refined = refine_totals(edges, self.table.read(before=batch_id), target_error)
        totals, metrics = store_measured(
            refined, mass=F.expr("coalesce(sum(total), 0)")
        )
        self._note(
            batch_id, metrics["mass"], max_residual(metrics["mass"], target_error)
        )
        self.table.replace(batch_id, self._with_ends(totals, edges))

    def result(self) -> DataFrame:
        # Exact totals are never below the initial increment, so clamping to it can only reduce the error.
        totals = self.table.read().selectExpr(
            "id AS wid", f"greatest(total, {INITIAL_INCREMENT}d) AS total"
        )
        return with_normalised_weights(totals).drop("total")


def stream_link_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain inbound link counts per title as pages are edited, as a cheap signal between PageRank runs."""
    job = LinkCounts(spark, folder or new_folder(spark, "link-counts"))
    return job.start_from(read_lines(spark, data_dir, "page_dump")).replay(data_dir)


def stream_page_weights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain page weights that approximate a full rebuild as page edits stream in."""
    job = PageWeights(spark, folder or new_folder(spark, "page-weights"))
    return job.start_from(read_lines(spark, data_dir, "page_dump")).replay(data_dir)
