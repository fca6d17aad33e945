"""Detect edits that revert an entity to an earlier version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import value_at
from knotwork.incremental.revisions import entity_revisions, initial_entities, usable
from knotwork.operators.keyed import lookup, add_running_totals
from knotwork.scratch import store
from knotwork.sources.tables import read_lines

# Keys that change with every revision, even if the content does not.
METADATA_KEYS = ("lastrevid", "modified")


def content_hash() -> Column:
    """Return a hash of the entity as `content`, ignoring revision metadata, key order and whitespace."""
    fields = F.map_filter(
        value_at("", "map<string,variant>"), lambda key, _: ~key.isin(*METADATA_KEYS)
    )
    return F.coalesce(F.sha2(F.to_json(fields), 256), F.lit("deleted")).alias("content")


def find_reverts(dump_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edit that reverts its entity to an earlier version, joined with the preceding edit.

    `restored_rev_id` is the first version with that content, or null if that version came from the dump.
    """
    revisions = usable(
        entity_revisions(edits, content_hash(), F.col("editor"))
    ).dropDuplicates(["rev_id"])
    versions = store(
        revisions.unionByName(
            initial_entities(dump_lines, content_hash()), allowMissingColumns=True
        )
    )
    versions = store(add_running_totals(versions, "id", ["rev_id"], version=F.lit(1)))
    first_occurrences = versions.groupBy("id", "content").agg(
        F.expr("min(version) AS first_version"),
        F.expr("min_by(rev_id, version) AS restored_rev_id"),
    )
    previous_versions = versions.selectExpr(
        "id", "version + 1", "content", "rev_id", "editor", "edited_at"
    ).toDF(
        "id", "version", "undone_content", "undone_rev_id", "undone_editor", "undone_at"
    )
    return (
        lookup(versions, first_occurrences, ["id", "content"])
        .filter("first_version < version")
        .join(previous_versions, ["id", "version"])
        .filter("content != undone_content")
        .withColumn(
            "stood_seconds", F.expr("unix_seconds(edited_at) - unix_seconds(undone_at)")
        )
        .select(
            "rev_id",
            "id",
            "editor",
            "undone_rev_id",
            "undone_editor",
            "restored_rev_id",
            "stood_seconds",
        )
    )


def edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reverts with their time to revert, to help choose how long to delay an update."""
    return find_reverts(
        read_lines(spark, data_dir, "entity_dump"),
        read_lines(spark, data_dir, "entity_edits"),
    )
