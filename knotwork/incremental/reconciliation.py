"""Reconcile snapshots against the next full dumps to recover changes missed by the edit feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.incremental.snapshots import EntitySnapshot, PageSnapshot, Snapshot
from knotwork.scratch import new_folder, store
from knotwork.session import run_concurrently
from knotwork.sinks.folders import write_json
from knotwork.sources.tables import read_lines

_REPAIR_ACTION = "CASE WHEN stored IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS repair"


class Reconciliation:
    """The `repairs` that sync a snapshot with a later dump, which is the source of truth regardless of revision ids.

    Records are first compared by a hash of their serialized text. Only mismatches are parsed and compared by
    value, and only records that still differ are written.
    """

    def __init__(self, snapshot: Snapshot, later_lines: DataFrame):
        self._snapshot, key = snapshot, snapshot.key
        self._later = store(
            snapshot.versions_of_dump(later_lines).drop(*snapshot.lasting)
        )
        preserved_columns = ["rev_id", "edited_at", *snapshot.lasting]
        stored = snapshot.table.read()
        text_digest = F.sha2(snapshot.spelling(), 256)
        mismatches = store(
            stored.select(
                key,
                F.when(~F.col("deleted"), text_digest).alias("stored"),
                *preserved_columns,
            )
            .join(self._later.select(key, text_digest.alias("later")), key, "full")
            .filter("NOT stored <=> later")
            .selectExpr(key, _REPAIR_ACTION, *preserved_columns)
        )
        update_candidates = store(mismatches.filter("repair = 'update'").select(key))
        old_digests, new_digests = (
            snapshot.with_digest(df.join(update_candidates, key, "semi")).select(
                key, "digest"
            )
            for df in (stored, self._later)
        )
        content_matches = (
            old_digests.union(new_digests)
            .groupBy(key, "digest")
            .count()
            .filter("count = 2")
        )
        self.repairs = store(mismatches.join(content_matches, key, "anti"))

    def report(self, dump_name: str) -> DataFrame:
        record_key = F.col(self._snapshot.key).cast("string").alias("record_key")
        return self.repairs.select(
            F.lit(dump_name).alias("dump"), record_key, "repair", "rev_id"
        )

    def apply(self) -> None:
        """Commit the repairs as one batch. Records keep their `rev_id`, so stale edits are still rejected."""
        table = self._snapshot.table
        upserts = self._later.drop("rev_id", "edited_at").join(
            self.repairs, self._snapshot.key
        )
        tombstones = self.repairs.filter("repair = 'delete'").withColumn(
            "deleted", F.lit(True)
        )
        table.commit(
            table.next_batch(),
            upserts.unionByName(tombstones, allowMissingColumns=True).drop("repair"),
        )


def _compare_with_later_dump(
    snapshot: Snapshot, spark: SparkSession, data_dir: str, kind: str
) -> Reconciliation:
    snapshot.load(read_lines(spark, data_dir, f"{kind}_dump"))
    snapshot.catch_up(read_lines(spark, data_dir, f"{kind}_edits"))
    return Reconciliation(snapshot, read_lines(spark, data_dir, f"{kind}_dump_later"))


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check the page and entity tables against the later dumps, then report and repair any discrepancies."""
    folder = folder or new_folder(spark, "reconciliation")
    pages, entities = run_concurrently(
        spark,
        partial(
            _compare_with_later_dump,
            PageSnapshot(spark, f"{folder}/pages"),
            spark,
            data_dir,
            "page",
        ),
        partial(
            _compare_with_later_dump,
            EntitySnapshot(spark, f"{folder}/entities"),
            spark,
            data_dir,
            "entity",
        ),
    )
    # Write the report first, because it cannot be regenerated once the tables are repaired.
    report = write_json(
        pages.report("pages").union(entities.report("entities")), f"{folder}/report"
    )
    run_concurrently(spark, pages.apply, entities.apply)
    return report
