"""Profile the fields and language coverage of the schemaless dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    DOCUMENT,
    is_object_at,
    keys_at,
    json_kind,
    value_at,
    with_document,
)
from knotwork.operators.entities import parse_entities
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import (
    DEFAULT_LANGUAGES,
    SECTIONS,
    Languages,
    get_site_key,
)
from knotwork.scratch import store, store_measured
from knotwork.sources.tables import read_lines


def count_fields(page_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Count records by record kind, top-level field and JSON type, with each group's first line number."""
    pages = with_document(page_lines, "line").filter(
        F.col("is_json") & is_object_at("")
    )
    records = pages.selectExpr("'page' AS record_kind", "line_no", DOCUMENT).union(
        parse_entities(entity_lines).select("route", "line_no", DOCUMENT)
    )
    entries = F.posexplode_outer(value_at("", "map<string,variant>")).alias(
        "position", "field", "value"
    )
    # Each record has exactly one row at position 0 (null if it has no fields), so the same pass also counts records.
    counts = store(
        records.select("record_kind", "line_no", entries)
        .groupBy("record_kind", "field", json_kind(F.col("value")).alias("json_kind"))
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(coalesce(position, 0) = 0) AS n_opened"),
            F.expr("min(line_no) AS first_line_no"),
        )
    )
    totals = counts.groupBy("record_kind").agg(F.expr("sum(n_opened) AS n_all"))
    return lookup(counts.filter("field IS NOT NULL"), totals, "record_kind").selectExpr(
        "record_kind",
        "field",
        "json_kind",
        "n_records",
        "n_records / n_all AS share",
        "first_line_no",
    )


def measure_language_coverage(
    entity_lines: DataFrame, current_languages: Languages = DEFAULT_LANGUAGES
) -> DataFrame:
    """Count the latest items with a label, description, aliases or sitelink in each language.

    `n_gained` is the number of items labelled in that language but in none of `current_languages`.
    """
    items = ItemGraph(
        entity_lines, *(keys_at(section).alias(section) for section in SECTIONS)
    )
    latest_items, metrics = store_measured(
        items.latest_items(*SECTIONS).drop("id"), n_items=F.count("*")
    )
    suffix = get_site_key("")
    encyclopedia_sites = F.filter("sitelinks", lambda site: site.endswith(suffix))
    item_languages = latest_items.withColumns(
        {
            "sitelinks": F.transform(
                encyclopedia_sites,
                lambda site: F.left(site, F.length(site) - len(suffix)),
            ),
            "is_covered": F.arrays_overlap("labels", F.lit(list(current_languages))),
        }
    ).withColumn("language", F.explode(F.array_distinct(F.concat(*SECTIONS))))
    return (
        item_languages.groupBy("language")
        .agg(
            *(
                F.expr(f"count_if(array_contains({section}, language)) AS n_{section}")
                for section in SECTIONS
            ),
            F.expr(
                "count_if(array_contains(labels, language) AND NOT is_covered) AS n_gained"
            ),
        )
        .filter("n_labels + n_descriptions + n_aliases > 0")
        .withColumn("label_share", F.col("n_labels") / metrics["n_items"])
    )


def dump_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types of both dumps to detect schema drift before a build."""
    return count_fields(
        read_lines(spark, data_dir, "page_dump"),
        read_lines(spark, data_dir, "entity_dump"),
    )


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item coverage per language, to help choose the languages for a build."""
    return measure_language_coverage(read_lines(spark, data_dir, "entity_dump"))
