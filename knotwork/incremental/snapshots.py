"""Snapshot tables of the current entities and pages."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import canonical_digest, with_document
from knotwork.incremental.revisions import (
    entity_revisions,
    filter_newer_revisions,
    page_revisions,
    quarantine_edits,
    initial_entities,
    initial_pages,
)
from knotwork.incremental.table import KeyedTable
from knotwork.operators.claims import facts
from knotwork.operators.entities import english_title, label
from knotwork.operators.pages import parse_pages
from knotwork.scratch import new_folder, scratch_scope, store
from knotwork.session import run_concurrently
from knotwork.sources.feeds import DEFAULT_BATCHES, batch_number
from knotwork.sources.tables import read_lines

# Batch id of the initial load from the dump. Edit batches start at 1.
DUMP_BATCH = 0


class Snapshot(ABC):
    """Stores the latest version of each key in `folder`/table and quarantines invalid edits in `folder`/unusable.

    Deletes are kept as tombstones with their `rev_id`, so a late-arriving older edit cannot undo them.
    """

    key: str
    # Columns whose values from the dump are preserved across all edits.
    lasting: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/table", [self.key])
        self.unusable_folder = f"{folder}/unusable"
        self._spark = spark

    @abstractmethod
    def versions_of_dump(self, lines: DataFrame) -> DataFrame:
        """Parse dump lines into the table's initial rows."""

    @abstractmethod
    def versions_of_edits(self, edits: DataFrame) -> DataFrame:
        """Return one row per edit, in the schema expected by `merge`."""

    @abstractmethod
    def with_digest(self, versions: DataFrame) -> DataFrame:
        """Add a `digest` column that is identical for versions with equal content."""

    @abstractmethod
    def spelling(self) -> Column:
        """Return a cheap text serialization of a version's content. Equal text implies equal content."""

    def load(self, lines: DataFrame) -> None:
        """Initialize the table from a dump, unless it is already initialized."""
        if not self.table.has(DUMP_BATCH):
            self.table.commit(DUMP_BATCH, self.versions_of_dump(lines))

    def merge(self, batch_id: int, revisions: DataFrame) -> None:
        """Upsert materialized `versions_of_edits` rows. Replays are idempotent, even under a different batch id."""
        newer_revisions = filter_newer_revisions(
            self.table, batch_id, revisions, self.lasting
        )
        changes = (
            self.table.read()
            .limit(0)
            .unionByName(newer_revisions, allowMissingColumns=True)
        )
        run_concurrently(
            self._spark,
            lambda: self.table.commit(batch_id, changes),
            lambda: quarantine_edits(revisions, self.unusable_folder, batch_id),
        )

    def catch_up(self, edits: DataFrame, n_batches: int = DEFAULT_BATCHES) -> None:
        """Merge edits as additional batches, in `sent_at` order."""
        first_batch_id = self.table.next_batch()
        batch_index = batch_number(edits, "sent_at", n_batches)
        for offset in range(n_batches):
            with scratch_scope(self._spark):
                self.merge(
                    first_batch_id + offset,
                    store(self.versions_of_edits(edits.filter(batch_index == offset))),
                )


class EntitySnapshot(Snapshot):
    """Entities keyed by `id`, with the full JSON text in `entity` and the most commonly queried fields."""

    key = "id"

    @staticmethod
    def _fields() -> list[Column]:
        return [
            F.col("element").alias("entity"),
            F.col("type"),
            label("en"),
            english_title(),
            facts(),
        ]

    def versions_of_dump(self, lines: DataFrame) -> DataFrame:
        return initial_entities(lines, *self._fields())

    def versions_of_edits(self, edits: DataFrame) -> DataFrame:
        return entity_revisions(edits, *self._fields())

    def with_digest(self, versions: DataFrame) -> DataFrame:
        return with_document(versions, "entity").withColumn(
            "digest", canonical_digest("entity")
        )

    def spelling(self) -> Column:
        return F.col("entity")


class PageSnapshot(Snapshot):
    """Pages keyed by `wid`, with their current title, link targets and original title from the dump."""

    key = "wid"
    lasting = ("dump_title",)

    def versions_of_dump(self, lines: DataFrame) -> DataFrame:
        return initial_pages(parse_pages(lines)).withColumn(
            "dump_title", F.col("title")
        )

    def versions_of_edits(self, edits: DataFrame) -> DataFrame:
        return page_revisions(edits)

    def with_digest(self, versions: DataFrame) -> DataFrame:
        return versions.withColumn("digest", F.sha2(self.spelling(), 256))

    def spelling(self) -> Column:
        return F.expr("to_json(struct(title, sort_array(targets)))")


def entity_snapshot_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the entity dump, upsert the edit feed, and return the current entities."""
    snapshot = EntitySnapshot(spark, folder or new_folder(spark, "entities"))
    snapshot.load(read_lines(spark, data_dir, "entity_dump"))
    snapshot.catch_up(read_lines(spark, data_dir, "entity_edits"))
    return snapshot.table.read().selectExpr(
        "id",
        "rev_id",
        "deleted",
        "type",
        "label_en",
        "english_title",
        "bigint(size(facts)) AS n_relationships",
    )


def page_snapshot_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the current pages after creates, edits, moves and deletes, along with their titles from the dump."""
    snapshot = PageSnapshot(spark, folder or new_folder(spark, "pages"))
    snapshot.load(read_lines(spark, data_dir, "page_dump"))
    snapshot.catch_up(read_lines(spark, data_dir, "page_edits"))
    pages = snapshot.table.read()
    return pages.selectExpr(
        "wid",
        "rev_id",
        "deleted",
        "title",
        "bigint(array_size(targets)) AS n_links",
        "dump_title",
    )
