"""Approximate distinct source and target counts per property, using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import read_relationships
from knotwork.scratch import new_folder
from knotwork.sinks.folders import write_table

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def build_property_sketches(relationships: DataFrame) -> DataFrame:
    """Build sketches per property. Sketches from different dump files can be unioned and estimated together."""
    # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
    return relationships.groupBy("property").agg(
        F.expr("count(*) AS n_relationships"),
        F.expr(f"hll_sketch_agg(xxhash64(src), {SKETCH_BITS}) AS sources"),
        F.expr(f"hll_sketch_agg(xxhash64(dest), {SKETCH_BITS}) AS dests"),
    )


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one row of estimates per property, plus a total row with scope "all"."""
    aggregations = (
        F.expr("coalesce(sum(n_relationships), 0) AS n_relationships"),
        F.expr("hll_sketch_estimate(hll_union_agg(sources, true)) AS approx_sources"),
        F.expr("hll_sketch_estimate(hll_union_agg(dests, true)) AS approx_dests"),
    )
    per_property = (
        sketches.groupBy("property")
        .agg(*aggregations)
        .selectExpr("'property' AS scope", "*")
    )
    return per_property.union(
        sketches.agg(*aggregations).selectExpr("'all'", "NULL", "*")
    )


def approx_property_cardinality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write sketches for each property and use them to estimate its distinct source and target counts."""
    sketches = build_property_sketches(read_relationships(spark, data_dir))
    return estimate_cardinality(
        write_table(sketches, folder or new_folder(spark, "sketches"))
    )
