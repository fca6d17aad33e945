"""Relationship changes since the dump: net changes and per-revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.incremental.revisions import entity_revisions, initial_entities, usable
from knotwork.operators.claims import TRIPLE_COLUMNS, facts
from knotwork.operators.keyed import get_latest_per_key, add_running_totals
from knotwork.scratch import new_folder, store
from knotwork.session import run_concurrently
from knotwork.sinks.folders import read_records, write_json, write_table
from knotwork.sinks.topics import NO_BROKERS, KafkaTopics
from knotwork.sources.tables import read_lines


def _diff_facts(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return the symmetric difference of `facts` per key, with an `is_added` flag."""
    return (
        before.selectExpr(*keys, "inline(facts)", "false AS is_after")
        .union(after.selectExpr(*keys, "inline(facts)", "true"))
        .groupBy(*keys, "dest", "property")
        .agg(
            F.expr("every(is_after) AS is_added"),
            F.expr("NOT any(is_after) AS is_removed"),
        )
        .filter("is_added OR is_removed")
        .drop("is_removed")
    )


def net_changes(dump_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the relationships added or removed between the dump and each entity's latest revision."""
    latest_revisions = store(
        get_latest_per_key(usable(entity_revisions(edits, facts())), "id", "rev_id")
    )
    baseline = initial_entities(dump_lines, facts()).join(
        latest_revisions, "id", "semi"
    )
    changes = _diff_facts(baseline, latest_revisions, "id").join(
        latest_revisions.select("id", "rev_id"), "id"
    )
    return changes.selectExpr(
        "id AS src",
        "dest",
        "property",
        "if(is_added, 'added', 'removed') AS change",
        "rev_id",
    )


def build_validity_intervals(dump_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each relationship's validity intervals, from the version that adds it to the one that removes it.

    Diffing each version against the previous one yields alternating add and remove events per relationship.
    Version and interval numbers are running totals, so a heavily edited entity is spread across many tasks.
    """
    baseline, revisions = run_concurrently(
        edits.sparkSession,
        lambda: store(initial_entities(dump_lines, facts())),
        lambda: store(
            usable(entity_revisions(edits, facts())).dropDuplicates(["rev_id"])
        ),
    )
    edited_ids = revisions.select("id").distinct()
    versions = baseline.join(edited_ids, "id", "semi").unionByName(revisions)
    versions = store(add_running_totals(versions, "id", ["rev_id"], version=F.lit(1)))
    events = _diff_facts(
        versions.withColumn("version", F.col("version") + 1), versions, "id", "version"
    )
    events = store(
        events.join(versions.drop("facts"), ["id", "version"]).withColumnRenamed(
            "id", "src"
        )
    )
    intervals = (
        add_running_totals(
            events, TRIPLE_COLUMNS, ["version"], spell=F.col("is_added").cast("int")
        )
        .groupBy(*TRIPLE_COLUMNS, F.expr("int(spell) AS spell"))
        .agg(
            F.expr("max(rev_id) FILTER (WHERE is_added) AS from_rev"),
            F.expr("max(rev_id) FILTER (WHERE NOT is_added) AS to_rev"),
            F.expr("max(edited_at) FILTER (WHERE is_added) AS valid_from"),
            F.expr("max(edited_at) FILTER (WHERE NOT is_added) AS valid_to"),
        )
    )
    unedited = (
        baseline.join(edited_ids, "id", "anti")
        .selectExpr("id AS src", "inline(facts)", "1 AS spell")
        .distinct()
    )
    return intervals.unionByName(unedited, allowMissingColumns=True)


def daily_churn(history: DataFrame) -> DataFrame:
    """Count the intervals opened, closed and active at end of day, per property and UTC day with a change."""
    events = history.selectExpr(
        "property",
        "valid_to",
        "stack(2, valid_from, true, valid_to, false) AS (at, is_added)",
    )
    # Intervals from the dump have a null start day, which sorts first and seeds the running total.
    return (
        events.filter("is_added OR valid_to IS NOT NULL")
        .groupBy(
            "property",
            F.expr("date_from_unix_date(int(floor(unix_seconds(at) / 86400))) AS day"),
        )
        .agg(
            F.expr("count_if(is_added) AS n_added"),
            F.expr("count_if(NOT is_added) AS n_removed"),
        )
        .withColumn(
            "n_holding",
            F.expr(
                "sum(n_added - n_removed) OVER (PARTITION BY property ORDER BY day)"
            ),
        )
        .filter("day IS NOT NULL")
    )


def relationship_delta(
    spark: SparkSession,
    data_dir: str,
    topics: KafkaTopics = NO_BROKERS,
    folder: str | None = None,
) -> DataFrame:
    """Write and publish only the relationships added or removed since the dump, instead of a full export."""
    folder = folder or new_folder(spark, "delta")
    inputs = read_lines(spark, data_dir, "entity_dump"), read_lines(
        spark, data_dir, "entity_edits"
    )
    delta = write_json(net_changes(*inputs), folder)
    topics.publish("relationship_changes", read_records(spark, folder))
    return delta


def relationship_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every relationship's validity intervals to support point-in-time queries of the graph."""
    inputs = read_lines(spark, data_dir, "entity_dump"), read_lines(
        spark, data_dir, "entity_edits"
    )
    return write_table(
        build_validity_intervals(*inputs), folder or new_folder(spark, "history")
    )


def relationship_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relationships added and removed per day and property, to measure how fast an export goes stale."""
    return daily_churn(
        build_validity_intervals(
            read_lines(spark, data_dir, "entity_dump"),
            read_lines(spark, data_dir, "entity_edits"),
        )
    )
