"""Find dump lines that a build would reject or fill with defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    is_present,
    is_object_at,
    text_at,
    variant_as_text,
    value_at,
)
from knotwork.operators.entities import english_title, has_link, parse_entity_lines
from knotwork.operators.pages import link_list, parse_page_lines
from knotwork.scratch import new_folder, store
from knotwork.sinks.folders import to_json_records, write_records
from knotwork.sources.tables import read_lines

# Problems that fail the run in strict mode.
FATAL_PROBLEMS = ("invalid_json", "bad_wid")


class MalformedDumpError(ValueError):
    """Raised in strict mode when a dump contains invalid JSON or an invalid page id."""


def raise_on_fatal_problems(problems: DataFrame) -> None:
    """Raise `MalformedDumpError` if any row has a fatal `problem`, reporting one offending line."""
    fatal_row = (
        problems.filter(F.col("problem").isin(*FATAL_PROBLEMS))
        .select("dump", "line_no", "problem")
        .first()
    )
    if fatal_row:
        raise MalformedDumpError(
            f"{fatal_row.problem} in the dump of {fatal_row.dump}, at line {fatal_row.line_no}"
        )


def _list_problems(
    lines: DataFrame, dump_name: str, checks: dict[str, Column]
) -> DataFrame:
    """Return one row per line and failed check. The raw text is included only for rejected lines."""
    problems = F.array_compact(
        F.array("rejection", *(F.when(failed, name) for name, failed in checks.items()))
    )
    return lines.withColumn("problem", F.explode(problems)).selectExpr(
        f"'{dump_name}' AS dump",
        "line_no",
        "problem",
        "problem <=> rejection AS rejected",
        "if(problem = rejection, line, NULL) AS line",
    )


def page_problems(lines: DataFrame) -> DataFrame:
    """Validate page lines, returning `dump`, `line_no`, `problem`, `rejected` and `line` for each problem."""
    is_json = F.col("is_json")
    is_object = is_json & is_object_at("")
    checks = {
        "blank": ~is_json & F.isnull("rejection"),
        "not_object": is_json & ~is_object,
        "no_wid": is_object & ~is_present(value_at("wid")),
        "no_title": is_object & text_at("title").isNull(),
        "links_not_list": is_object
        & link_list().isNull()
        & is_present(value_at("links")),
        "link_without_id": is_object
        & F.exists(link_list(), lambda link: variant_as_text(link["id"]).isNull()),
    }
    return _list_problems(parse_page_lines(lines), "pages", checks)


def entity_problems(lines: DataFrame) -> DataFrame:
    """Validate entity lines, returning `dump`, `line_no`, `problem`, `rejected` and `line` for each problem."""
    checks = {
        "blank": F.expr("NOT is_json AND rejection IS NULL AND line NOT IN ('[', ']')"),
        "no_id": F.expr("is_entity AND id IS NULL"),
        "no_type": F.expr("is_entity AND type IS NULL"),
        "bad_english_link": F.expr("route = 'item'")
        & has_link()
        & english_title().isNull(),
    }
    return _list_problems(parse_entity_lines(lines), "entities", checks)


def validate(
    page_lines: DataFrame,
    entity_lines: DataFrame,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Return the problems in both dumps and write the rejected lines, unchanged, to `quarantine_dir`.

    With `strict`, invalid JSON or an invalid page id raises `MalformedDumpError` after the quarantine write.
    """
    problems = store(page_problems(page_lines).union(entity_problems(entity_lines)))
    write_records(
        to_json_records(problems.filter("rejected").drop("rejected")), quarantine_dir
    )
    if strict:
        raise_on_fatal_problems(problems)
    return problems.drop("line")


def dump_validation(
    spark: SparkSession, data_dir: str, strict: bool = False, folder: str | None = None
) -> DataFrame:
    """Return one row per dump line and problem, and quarantine the rejected lines."""
    dumps = read_lines(spark, data_dir, "page_dump"), read_lines(
        spark, data_dir, "entity_dump"
    )
    return validate(*dumps, folder or new_folder(spark, "quarantine"), strict)
