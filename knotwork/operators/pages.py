"""Parse typed page records from the lines of a page dump or an edit feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    integer_at,
    is_blank,
    is_present,
    parse_failure_reason,
    text_at,
    variant_as_text,
    value_at,
    with_document,
)
from knotwork.sources.tables import read_lines

# Defaults for a missing page ID, page title and link target.
DEFAULT_WID = 0
DEFAULT_TITLE = "xxx"
DEFAULT_TARGET = "x"


def link_list() -> Column:
    """Return a page's `links` array, or null if the field is not an array."""
    return value_at("links", "array<struct<id:variant>>")


def _parse_wid() -> Column:
    wid_string = value_at("wid", "binary").cast("string")
    return F.coalesce(
        integer_at("wid"),
        F.when(wid_string.rlike(r"\A[+-]?[0-9]+\z"), wid_string.try_cast("bigint")),
        F.when(~is_present(value_at("wid")), DEFAULT_WID),
    )


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column and add `wid`, `title`, `targets` and `rejection`.

    Blank lines and non-object JSON are treated as pages with all fields missing. `rejection` holds the reason
    a line is invalid ("no_line", "invalid_json", "too_deep" or "bad_wid") and is null for valid pages.
    """
    targets = F.transform(
        link_list(),
        lambda link: F.coalesce(variant_as_text(link["id"]), F.lit(DEFAULT_TARGET)),
    )
    fields = {
        "wid": _parse_wid(),
        "title": F.coalesce(text_at("title"), F.lit(DEFAULT_TITLE)),
        "targets": F.coalesce(targets, F.array()),
    }
    rejection = (
        F.when(F.isnull("line"), "no_line")
        .when(~F.col("is_json") & ~is_blank("line"), parse_failure_reason("line"))
        .when(F.isnull("wid"), "bad_wid")
    )
    return (
        with_document(lines, "line")
        .withColumns(fields)
        .withColumn("rejection", rejection)
    )


def parse_pages(lines: DataFrame) -> DataFrame:
    """Parse lines with `parse_page_lines` and keep only the valid pages."""
    return parse_page_lines(lines).filter("rejection IS NULL")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the archived page dump."""
    return parse_pages(read_lines(spark, data_dir, "page_dump"))


def build_title_lookup(pages: DataFrame) -> DataFrame:
    """Return one row per exact title, with the `wid` of its latest page and its page count."""
    return pages.groupBy("title").agg(
        F.expr("max_by(wid, line_no) AS wid"), F.expr("count(*) AS n_pages")
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page in the dump with its ID, title and link count, using defaults for missing values."""
    return read_pages(spark, data_dir).selectExpr(
        "line_no", "wid", "title", "bigint(size(targets)) AS n_links"
    )


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its page ID, using the last line when a title is duplicated."""
    return build_title_lookup(read_pages(spark, data_dir))
