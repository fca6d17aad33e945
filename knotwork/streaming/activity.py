"""Edit activity aggregated by hourly window and by session (burst)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.incremental.revisions import entity_revisions
from knotwork.incremental.table import (
    KeyedTable,
    add_to_totals,
    deduplicate_across_batches,
)
from knotwork.scratch import new_folder
from knotwork.streaming.job import StreamJob

# An edit is late if it was sent more than this long after it was made.
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

# Maximum inactivity gap within a burst.
BURST_GAP = "30 minutes"


class HourlyActivity(StreamJob):
    """Count edits, distinct entities, deletes, unusable edits and late edits per hour of `edited_at`.

    A batch updates every hourly window it has data for, however old. Each entity is counted once per window.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entity_hours = KeyedTable(
            spark, f"{folder}/entity-hours", ["hour_start", "id"]
        )
        self.hours = KeyedTable(spark, f"{folder}/hours", ["hour_start"])

    def transform(self, edits: DataFrame) -> DataFrame:
        revisions = entity_revisions(
            edits, F.expr(f"sent_at > edited_at + {LATENESS_THRESHOLD} AS is_late")
        )
        return revisions.withColumn(
            "hour_start", F.window("edited_at", "1 hour")["start"]
        ).drop("unusable_line")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        edits = self.new_revisions(df, batch_id)
        edit_counts = edits.groupBy("hour_start").agg(
            F.expr("count(*) AS n_edits"),
            F.expr("count_if(deleted) AS n_deletes"),
            F.expr("count(problem) AS n_unusable"),
            F.expr("count_if(is_late) AS n_late"),
        )
        new_entity_hours = deduplicate_across_batches(
            self.entity_hours, batch_id, edits.select("hour_start", "id")
        )
        entity_counts = new_entity_hours.groupBy("hour_start").agg(
            F.expr("count(*) AS n_entities")
        )
        add_to_totals(
            self.hours,
            batch_id,
            edit_counts.join(entity_counts, "hour_start", "left").fillna(0),
        )

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "hour_start", "n_edits", "n_entities", "n_deletes", "n_unusable", "n_late"
        )


def _aggregate_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return (
        spans.groupBy("entity_id", group_col)
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_edits) AS n_edits"),
            F.expr("max(last_rev_id) AS last_rev_id"),
            F.expr("max_by(last_op, last_rev_id) AS last_op"),
        )
        .drop(group_col)
    )


def sessionize_spans(spans: DataFrame) -> DataFrame:
    """Merge each entity's edit spans that overlap or are at most `BURST_GAP` apart.

    Spans that start in the same time bucket of that length always share a session, so they are pre-aggregated.
    The window function then processes at most one row per bucket, however often an entity is edited.
    """
    buckets = _aggregate_spans(
        spans.withColumn("slot", F.window("started_at", BURST_GAP)["start"]), "slot"
    )
    entity_window = Window.partitionBy("entity_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "opens",
        F.col("started_at") > previous_max_end + F.expr(f"INTERVAL {BURST_GAP}"),
    )
    return _aggregate_spans(
        flagged.withColumn("burst", F.count_if("opens").over(entity_window)), "burst"
    )


class EditBursts(StreamJob):
    """Sessionize edits per entity. Each batch rewrites its entities' bursts, so a late edit can merge two bursts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", ["entity_id"])

    def transform(self, edits: DataFrame) -> DataFrame:
        return edits.select("rev_id", "entity_id", "edited_at", "op")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        span = ("edited_at AS started_at", "edited_at AS ended_at", "1L AS n_edits")
        df = self.new_revisions(df, batch_id).selectExpr(
            "entity_id", *span, "rev_id AS last_rev_id", "op AS last_op"
        )
        if self.table.exists(before=batch_id):
            df = df.unionByName(
                self.table.read(before=batch_id, matching=df.select("entity_id"))
            )
        self.table.commit(batch_id, sessionize_spans(df))

    def result(self) -> DataFrame:
        return self.table.read()


def stream_edit_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the entity feed into hourly counts of edits, distinct entities, unusable rows and late edits."""
    return HourlyActivity(spark, folder or new_folder(spark, "hours")).replay(data_dir)


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Collapse each burst of edits to an entity into one update, so that only its last revision needs publishing."""
    return EditBursts(spark, folder or new_folder(spark, "bursts")).replay(data_dir)
