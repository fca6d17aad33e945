"""Parse entities from a JSON array dump or an edit feed, and extract their fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    optimiser_barrier,
    is_blank,
    is_object_at,
    parse_failure_reason,
    text_at,
    value_at,
    with_document,
)
from knotwork.scratch import store
from knotwork.sources.tables import read_lines

# Strip the JSON array syntax from a line: a standalone bracket or a single trailing comma.
_ARRAY_ELEMENT_EXPR = """
    CASE WHEN line IN ('[', ']') THEN ''
         WHEN endswith(line, ',') THEN string(left(binary(line), octet_length(line) - 1))
         ELSE line END
"""


def parse_entity_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column and add `is_entity`, `rejection`, `id`, `type` and `route`.

    Each JSON object is an entity, routed to "item", "property" or "dropped" by its type. Brackets and blank
    lines are neither entities nor rejected. All other lines get a `rejection` of "no_line", "invalid_json",
    "too_deep" or "not_object". When `is_entity` is false, `route` is null and the entity fields are undefined.
    """
    elements = lines.select(
        "*", optimiser_barrier(F.expr(_ARRAY_ELEMENT_EXPR)).alias("element")
    )
    fields = {
        "is_entity": F.col("is_json") & is_object_at(""),
        "id": text_at("id"),
        "type": text_at("type"),
    }
    rejection = (
        F.when(F.isnull("line"), "no_line")
        .when(F.expr("is_json AND NOT is_entity"), "not_object")
        .when(~F.col("is_json") & ~is_blank("element"), parse_failure_reason("element"))
    )
    route = F.expr(
        "CASE WHEN is_entity THEN if(type IN ('item', 'property'), type, 'dropped') END"
    )
    return (
        with_document(elements, "element")
        .withColumns(fields)
        .withColumns({"rejection": rejection, "route": route})
    )


def parse_entities(lines: DataFrame) -> DataFrame:
    """Parse lines with `parse_entity_lines` and keep only the entities."""
    return parse_entity_lines(lines).filter("is_entity")


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the archived entity dump."""
    return parse_entities(read_lines(spark, data_dir, "entity_dump"))


def label(language: str) -> Column:
    """Return the entity's label, aliased as `label_<language>`."""
    return text_at(f"labels.{language}.value").alias(f"label_{language}")


def english_title() -> Column:
    """Return the title of the entity's English page, or null if it has none."""
    return text_at("sitelinks.enwiki.title").alias("english_title")


def title_key() -> Column:
    """Return the item-to-page join key: the English title, or "" if it is missing."""
    return F.coalesce(english_title(), F.lit("")).alias("title_key")


def has_link() -> Column:
    """Return whether the entity's sitelinks contain the `enwiki` key, regardless of its value."""
    return value_at("sitelinks.enwiki").isNotNull().alias("has_link")


def flag_latest(entities: DataFrame) -> DataFrame:
    """Add `is_latest`, which is true for the last line per id and type, and false when the id is null."""
    latest_lines = (
        entities.filter("id IS NOT NULL")
        .groupBy("id", "type")
        .agg(F.max("line_no").alias("line_no"))
    )
    flags = latest_lines.selectExpr("line_no", "true AS is_latest")
    return entities.join(flags, "line_no", "left").fillna({"is_latest": False})


def entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entity in the dump with its route ("item", "property" or "dropped") and `is_latest` flag."""
    return flag_latest(
        store(read_entities(spark, data_dir).select("line_no", "id", "type", "route"))
    )


def item_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item line with the English title used to join it to a page."""
    return (
        read_entities(spark, data_dir)
        .filter("route = 'item'")
        .select("line_no", "id", has_link(), title_key())
    )
