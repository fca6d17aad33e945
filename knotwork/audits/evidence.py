"""Measure the reference and qualifier coverage of statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import variant_as_text, value_at
from knotwork.operators.items import ItemGraph

_STATEMENT_SCHEMA = "struct<rank:string,mainsnak:struct<property:variant>,references:array<struct<>>,qualifiers:map<string,struct<>>>"
_FLAGS = ("referenced", "qualified", "deprecated")


def evidence_flags() -> Column:
    """Build the `evidence` column: each statement's `property` and its referenced, qualified and deprecated flags."""

    def build_flags(statement: Column) -> Column:
        return F.struct(
            F.coalesce(
                variant_as_text(statement["mainsnak"]["property"]), F.lit("")
            ).alias("property"),
            (F.size(statement["references"]) > 0).alias("referenced"),
            (F.size(statement["qualifiers"]) > 0).alias("qualified"),
            (statement["rank"] == "deprecated").alias("deprecated"),
        )

    statement_arrays = F.array_compact(
        F.map_values(value_at("claims", f"map<string,array<{_STATEMENT_SCHEMA}>>"))
    )
    return F.transform(F.array_compact(F.flatten(statement_arrays)), build_flags).alias(
        "evidence"
    )


def summarise_evidence(items: DataFrame) -> DataFrame:
    """Aggregate statement counts, flag counts and the share of referenced statements by property."""
    return (
        items.selectExpr("inline(evidence)")
        .groupBy("property")
        .agg(
            F.expr("count(*) AS n_statements"),
            *(F.count_if(flag).alias(f"n_{flag}") for flag in _FLAGS),
        )
        .withColumn("referenced_share", F.expr("n_referenced / n_statements"))
    )


def statement_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest items' references, qualifiers and ranks by property. The export drops all three."""
    return summarise_evidence(
        ItemGraph.read(spark, data_dir, evidence_flags()).latest_items("evidence")
    )
