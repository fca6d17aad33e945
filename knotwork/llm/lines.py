"""Line-level deduplication: remove boilerplate lines that appear on too many of a site's pages."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.corpus import deduplicate_by_id, materialise, with_text
from knotwork.operators.keyed import lookup

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_LINES_PER_SLOT = 4


def _site_key(host_col: str) -> Column:
    """Build a non-null join key for the site. The prefix distinguishes an empty host from a null one."""
    return F.coalesce(F.concat(F.lit("/"), F.col(host_col).cast("string")), F.lit(""))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    """Hash a line to a 128-bit key to avoid shuffling its text."""
    return F.struct(
        F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
    )


def find_boilerplate(
    pages: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the boilerplate lines per `site`, with their hash (`high`, `low`) and fraction of pages (`share`).

    A line is boilerplate if it appears on more than `ratio` of the host's pages and on at least `min_pages`,
    which avoids false positives on small sites. Each line is counted at most once per page.
    """
    lines = F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _trim_line)))
    line_counts = (
        pages.select(_site_key(host_col).alias("site"), lines.alias("line"))
        .filter("line != ''")
        .select("site", _line_hash(F.col("line")).alias("key"))
        .groupBy("site", "key.high", "key.low")
        .agg(F.count("*").alias("n_pages"))
    )
    site_totals = pages.groupBy(_site_key(host_col).alias("site")).agg(
        F.count("*").alias("site_pages")
    )
    return (
        lookup(line_counts.filter(F.col("n_pages") >= min_pages), site_totals, "site")
        .selectExpr("site", "high", "low", "n_pages / site_pages AS share")
        .filter(F.col("share") > ratio)
    )


def _build_hash_tables(boilerplate: DataFrame) -> DataFrame:
    """Build one row per site with a hash table (`slots`) of its boilerplate lines for constant-time lookups.

    Regardless of a site's page count, the number of entries is at most its mean lines per page divided by the ratio.
    """
    sizes = boilerplate.groupBy("site").agg(
        F.expr(f"ceil(count(*) / {_LINES_PER_SLOT}) AS n_slots")
    )
    entries = boilerplate.join(sizes, "site").selectExpr(
        "site", "pmod(high, n_slots) AS slot", "(high, low) AS key"
    )
    return (
        entries.union(
            sizes.selectExpr("site", "explode(sequence(0L, n_slots - 1))", "NULL")
        )
        .groupBy("site", "slot")
        .agg(F.collect_list("key").alias("keys"))
        .groupBy("site")
        .agg(F.expr("sort_array(collect_list((slot, keys))).keys AS slots"))
    )


def drop_boilerplate(
    documents: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the lines detected by `find_boilerplate` from each document, preserving all columns.

    The lookup table grows with the number of hosts, not pages. As long as it is small enough for Spark to
    broadcast, no text is shuffled.

    Text is split on newlines, and lines are trimmed before comparison. Blank lines and lines whose share equals
    `ratio` are kept. A document that loses all its lines is kept with empty text; null text remains null and
    counts as a page. Pages with a null host are grouped as one site. `n_chars` is recomputed from the new text.
    Null and duplicate ids are handled by `corpus.deduplicate_by_id`, and empty input produces no rows.
    """
    pages = deduplicate_by_id(documents)
    lookup_col = f"boilerplate_{uuid4().hex}"
    hash_tables = materialise(
        _build_hash_tables(
            materialise(find_boilerplate(pages, host_col, ratio, min_pages))
        )
    )
    joined = pages.join(
        hash_tables.select(F.struct("*").alias(lookup_col)),
        _site_key(host_col) == F.col(lookup_col)["site"],
        "left",
    )
    slots = F.col(lookup_col)["slots"]

    def is_content_line(line: Column) -> Column:
        key = _line_hash(_trim_line(line))
        return ~F.array_contains(
            F.get(slots, F.pmod(key["high"], F.size(slots)).cast("int")), key
        )

    cleaned = F.array_join(F.filter(F.split("text", "\n"), is_content_line), "\n")
    return with_text(
        joined, F.when(slots.isNull(), F.col("text")).otherwise(cleaned)
    ).drop(lookup_col)
