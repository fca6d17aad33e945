"""Normalize dump lines and edits into versioned page and entity records.

A version from the dump has a null `rev_id` and is superseded by any edit; among edits the highest `rev_id` wins,
regardless of arrival order. An invalid edit has a non-null `problem` and keeps its raw line in `unusable_line`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.incremental.table import KeyedTable
from knotwork.operators.entities import parse_entities, parse_entity_lines
from knotwork.operators.keyed import get_latest_per_key, lookup
from knotwork.operators.pages import parse_page_lines
from knotwork.scratch import store
from knotwork.sinks.folders import append_records, to_json_records

_DUMP_VERSION_COLUMNS = (
    "bigint(NULL) AS rev_id",
    "timestamp(NULL) AS edited_at",
    "false AS deleted",
)
_UNUSABLE_LINE = "if(problem IS NULL, NULL, line) AS unusable_line"


def initial_entities(lines: DataFrame, *fields: Column) -> DataFrame:
    """Return `id` and `fields` from the last dump line for each id, regardless of entity type.

    Superseded lines are found using only ids and line numbers. As long as they are few, no entity data is shuffled.
    """
    entities = store(
        parse_entities(lines).filter("id IS NOT NULL").select("id", "line_no", *fields)
    )
    duplicate_ids = (
        entities.groupBy("id")
        .agg(F.expr("max(line_no) AS last"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    superseded = store(
        lookup(entities, duplicate_ids, "id", "inner")
        .filter("line_no < last")
        .select("line_no")
    )
    return entities.join(superseded, "line_no", "anti").selectExpr(
        "* EXCEPT (line_no)", *_DUMP_VERSION_COLUMNS
    )


def entity_revisions(edits: DataFrame, *fields: Column) -> DataFrame:
    """Return one version per edit, keyed by its `entity_id`. For deletes, `line` is optional and ignored."""
    parsed = parse_entity_lines(
        edits.withColumn("line", F.expr("if(op = 'delete', NULL, line)"))
    )
    rejection_reason = F.expr(
        "if(op = 'delete' OR is_entity, NULL, coalesce(rejection, 'blank'))"
    )
    return parsed.withColumn("problem", rejection_reason).select(
        F.expr("entity_id AS id"),
        *fields,
        "rev_id",
        "edited_at",
        F.expr("op = 'delete' AS deleted"),
        "problem",
        F.expr(_UNUSABLE_LINE),
    )


def initial_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate the dump's pages by `wid`, keeping the last line."""
    latest_pages = get_latest_per_key(
        pages.select("wid", "title", "targets", "line_no"), "wid", "line_no"
    )
    return latest_pages.selectExpr("*", *_DUMP_VERSION_COLUMNS)


def page_revisions(edits: DataFrame) -> DataFrame:
    """Return one version per edit, keyed by the `wid` in its line. Deletes have null `title` and `targets`."""
    return (
        parse_page_lines(edits)
        .withColumnRenamed("rejection", "problem")
        .selectExpr(
            "wid",
            "if(op = 'delete', NULL, title) AS title",
            "if(op = 'delete', NULL, targets) AS targets",
            "rev_id",
            "edited_at",
            "op = 'delete' AS deleted",
            "problem",
            _UNUSABLE_LINE,
        )
    )


def usable(revisions: DataFrame) -> DataFrame:
    return revisions.filter("problem IS NULL").drop("problem", "unusable_line")


def latest_versions(baseline: DataFrame, revisions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key, including deletes. Only the edits are aggregated."""
    latest_revisions = get_latest_per_key(usable(revisions), key, "rev_id")
    return baseline.join(latest_revisions, key, "anti").unionByName(
        latest_revisions, allowMissingColumns=True
    )


def active_pages(versions: DataFrame) -> DataFrame:
    """Return non-deleted pages, with a `line_no` that resolves duplicate titles by latest edit, then last line."""
    return versions.filter("NOT deleted").selectExpr(
        "wid", "title", "targets", "struct(rev_id, line_no) AS line_no"
    )


def filter_newer_revisions(
    table: KeyedTable,
    batch_id: int,
    revisions: DataFrame,
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest valid revision if newer than the stored row, carrying over `preserved_columns`."""
    latest_revisions = get_latest_per_key(usable(revisions), table.keys, "rev_id")
    if not table.exists(before=batch_id):
        return latest_revisions
    stored = table.read(before=batch_id, matching=revisions.select(*table.keys))
    preserved_aggs = [F.max(name).alias(name) for name in preserved_columns]
    stored_state = stored.groupBy(*table.keys).agg(
        F.expr("max(rev_id) AS stored_rev_id"), *preserved_aggs
    )
    newer = latest_revisions.join(stored_state, table.keys, "left").filter(
        "stored_rev_id IS NULL OR rev_id > stored_rev_id"
    )
    return newer.drop("stored_rev_id")


def quarantine_edits(revisions: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently write a batch's invalid edits as JSON lines."""
    invalid_edits = revisions.filter("problem IS NOT NULL").selectExpr(
        "rev_id", "problem", "unusable_line AS line"
    )
    append_records(to_json_records(invalid_edits.distinct()), folder, batch_id)
