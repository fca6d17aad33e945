"""Extract statements and item-to-item relationships from entity claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import is_present, variant_as_text, value_at
from knotwork.operators.entities import read_entities

# Placeholder ids for a source item with no id and a target with no numeric id.
DEFAULT_SRC = "00"
DEFAULT_DEST = "Q0"

# Property ids for an item's class, a class's superclass and an item's realm.
INSTANCE_OF = "P1"
SUBCLASS_OF = "P2"
REALM = "P4"

TRIPLE_COLUMNS = ("src", "dest", "property")

_ENTITY_VALUE_SCHEMA = "struct<`entity-type`:string,`numeric-id`:variant>"
_FACT_STATEMENT_SCHEMA = f"struct<rank:string,mainsnak:struct<property:variant,datavalue:struct<value:{_ENTITY_VALUE_SCHEMA}>>>"
_GENERIC_STATEMENT_SCHEMA = "struct<rank:variant,mainsnak:struct<property:variant,datavalue:struct<type:variant,value:variant>>>"


def statement_lists(without: str | None = None) -> Column:
    """Return an entity's statement arrays, excluding claim key `without`. Only rank, property and target are parsed."""
    claims = value_at("claims", f"map<string,array<{_FACT_STATEMENT_SCHEMA}>>")
    if without is not None:
        claims = F.map_filter(claims, lambda key, _: key != without)
    return F.array_compact(F.map_values(claims))


def points_to_item(statement: Column) -> Column:
    return statement["mainsnak"]["datavalue"]["value"]["entity-type"] == "item"


def fact_fields(statement: Column) -> tuple[Column, Column]:
    """Extract `dest` and `property` from a statement that points to an item. The claim key is ignored."""
    snak = statement["mainsnak"]
    dest = F.concat(
        F.lit("Q"), variant_as_text(snak["datavalue"]["value"]["numeric-id"])
    )
    return (
        F.coalesce(dest, F.lit(DEFAULT_DEST)).alias("dest"),
        F.coalesce(variant_as_text(snak["property"]), F.lit("")).alias("property"),
    )


def facts(without: str | None = None) -> Column:
    """Build the `facts` array: one (`dest`, `property`) struct per relationship of an item; empty for other entities."""
    statements = F.filter(F.flatten(statement_lists(without)), points_to_item)
    fact_structs = F.transform(
        statements, lambda statement: F.struct(*fact_fields(statement))
    )
    return F.coalesce(F.when(F.expr("route = 'item'"), fact_structs), F.array()).alias(
        "facts"
    )


def claim_keys() -> Column:
    """Build the `claim_keys` array: an entity's sorted claim keys that have at least one statement."""
    claims = value_at("claims", "map<string,array<struct<>>>")
    populated_keys = F.map_keys(
        F.map_filter(claims, lambda _, statements: F.size(statements) > 0)
    )
    return F.coalesce(F.sort_array(populated_keys), F.array()).alias("claim_keys")


def relationships(entities: DataFrame) -> DataFrame:
    """Explode `facts` into rows of `src`, `dest` and `property`, preserving duplicates."""
    return entities.selectExpr(
        f"coalesce(id, '{DEFAULT_SRC}') AS src", "inline_outer(facts)"
    ).filter("dest IS NOT NULL")


def related_by(triples: DataFrame, property_id: str) -> DataFrame:
    """Return the distinct (`src`, `dest`) pairs for one property."""
    return (
        triples.filter(F.col("property") == property_id)
        .select("src", "dest")
        .distinct()
    )


def read_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read relationships from the archived dump. Intended for jobs that scan them only once."""
    return relationships(read_entities(spark, data_dir).select("id", facts()))


def flatten_statements(entities: DataFrame) -> DataFrame:
    """Explode claims into one row per statement, with its position, main fields and the `statement` struct."""
    claims = value_at("claims", f"map<string,array<{_GENERIC_STATEMENT_SCHEMA}>>")
    exploded_claims = entities.select(
        "line_no", "id", "route", F.explode(claims).alias("claim_key", "statements")
    )
    return exploded_claims.selectExpr(
        "*", "posexplode(statements) AS (statement_no, statement)"
    ).select(
        "line_no",
        "claim_key",
        "statement_no",
        "id",
        variant_as_text("statement.mainsnak.property").alias("property"),
        variant_as_text("statement.rank").alias("statement_rank"),
        variant_as_text("statement.mainsnak.datavalue.type").alias("value_type"),
        "route",
        "statement",
    )


def classify_statements(entities: DataFrame) -> DataFrame:
    """Return one row per statement with its `outcome`: "relationship", or the first reason it does not qualify."""
    value = F.col("statement.mainsnak.datavalue.value")
    outcome = (
        F.when(F.col("route") != "item", "not_on_item")
        .when(F.isnull("statement.mainsnak"), "no_mainsnak")
        .when(~is_present(value), "no_value")
        .when(
            F.try_variant_get(value, "$.entity-type", "string") == "item",
            "relationship",
        )
        .otherwise("other_value")
    )
    return (
        flatten_statements(entities)
        .withColumn("outcome", outcome)
        .drop("route", "statement")
    )


def claim_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements in the dump, with the reason each does or does not become a relationship."""
    return classify_statements(read_entities(spark, data_dir))
