"""Maintain the current relationships of all edited items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.incremental.revisions import (
    entity_revisions,
    filter_newer_revisions,
    quarantine_edits,
)
from knotwork.incremental.table import KeyedTable
from knotwork.operators.claims import TRIPLE_COLUMNS, facts
from knotwork.scratch import new_folder
from knotwork.session import run_concurrently
from knotwork.streaming.job import StreamJob


class RelationshipTable(StreamJob):
    """Upsert relationships by entity: a newer revision replaces all of that entity's rows.

    An entity without relationships keeps a tombstone row with a null `dest`. Its `rev_id` prevents
    late-arriving older edits from being applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", ["src"])

    def transform(self, edits: DataFrame) -> DataFrame:
        return entity_revisions(edits, facts()).withColumnRenamed("id", "src")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = (
            filter_newer_revisions(self.table, batch_id, batch_df)
            .selectExpr("src", "inline_outer(facts)", "rev_id")
            .groupBy(*TRIPLE_COLUMNS, "rev_id")
            .agg(F.expr("count(dest) AS n_statements"))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.commit(batch_id, changes),
            lambda: quarantine_edits(batch_df, f"{self.folder}/unusable", batch_id),
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("dest IS NOT NULL")
            .select(*TRIPLE_COLUMNS, "n_statements", "rev_id")
        )


def stream_relationship_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the relationships of all edited items, excluding those retracted by a newer revision or a delete."""
    return RelationshipTable(
        spark, folder or new_folder(spark, "relationships")
    ).replay(data_dir)
