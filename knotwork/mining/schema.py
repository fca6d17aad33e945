"""Infer the graph schema: the source and destination classes that each property connects.

To avoid join fan-out on endpoints with many classes, counts are aggregated per class set first. Each set is
expanded into individual classes only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import (
    INSTANCE_OF,
    DEFAULT_DEST,
    DEFAULT_SRC,
    read_relationships,
)
from knotwork.operators.keyed import lookup
from knotwork.scratch import store

_COUNT_COLUMNS = ("n_relationships", "n_sources")


def _set_fingerprint(column: str) -> Column:
    """Aggregate a group's distinct values into a 128-bit fingerprint, independent of row order and partitioning."""
    return F.expr(
        f"concat_ws(' ', hex(bit_xor(xxhash64({column}))), hex(bit_xor(xxhash64(1, {column}))))"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _build_class_sets(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `class_set` and its size (`width`) per `id`, and each set's classes. The set "" contains the class ""."""
    class_sets = store(
        memberships.groupBy("id").agg(
            _set_fingerprint("class").alias("class_set"), F.expr("count(*) AS width")
        )
    )
    representatives = class_sets.groupBy("class_set").agg(F.expr("min(id) AS id"))
    classes = lookup(memberships, representatives, "id", "inner").select(
        "class_set", "class"
    )
    return class_sets, store(
        classes.union(memberships.sparkSession.sql("SELECT '', ''"))
    )


def _count_sources_outside_largest_set(
    edge_counts: DataFrame, profiles: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return each profile's source count once per dest class that is absent from its largest dest set."""
    smaller_sets = lookup(
        edge_counts.drop("src_set"), profiles, ["src", "property"], "inner"
    ).filter("dest_set != widest")
    expanded = lookup(smaller_sets, classes, "dest_set", "inner")
    candidates = expanded.selectExpr(
        "src", "src_set", "property", "widest AS dest_set", "dest_class", "n_sources"
    )
    return lookup(candidates.distinct(), classes, ["dest_class", "dest_set"], "anti")


def summarise_classes(relationships: DataFrame) -> DataFrame:
    """Count distinct relationships per source class, property and dest class. Items without a class use "".

    Sources that have the same classes and reach the same class sets through a property are grouped into a
    profile, with one source as its representative.
    """
    triples = store(
        relationships.filter(
            f"src != '{DEFAULT_SRC}' AND dest != '{DEFAULT_DEST}'"
        ).distinct()
    )
    class_sets, classes = _build_class_sets(
        triples.filter(F.col("property") == INSTANCE_OF).selectExpr(
            "src AS id", "dest AS class"
        )
    )
    edges = triples.filter(F.col("property") != INSTANCE_OF)
    dest_classes = classes.toDF("dest_set", "dest_class")
    dest_set_counts = (
        lookup(edges, class_sets.toDF("dest", "dest_set", "width"), "dest")
        .groupBy("src", "property", "dest_set", "width")
        .agg(F.expr("count(*) AS n_relationships"))
    )
    edge_counts = store(
        lookup(
            dest_set_counts,
            class_sets.selectExpr("id AS src", "class_set AS src_set"),
            "src",
        ).fillna("")
    )
    profiles = store(
        edge_counts.groupBy("src", "src_set", "property")
        .agg(
            _set_fingerprint("dest_set").alias("dest_sets"),
            F.expr("max(struct(width, dest_set)).dest_set AS widest"),
        )
        .groupBy("src_set", "property", "dest_sets", "widest")
        .agg(F.expr("count(*) AS n_sources"), F.expr("min(src) AS src"))
    )
    per_set = edge_counts.unionByName(
        profiles.withColumnRenamed("widest", "dest_set"), allowMissingColumns=True
    )
    per_class = lookup(
        _sum_counts(per_set, "src_set", "property", "dest_set"),
        dest_classes,
        "dest_set",
        "inner",
    )
    per_class = per_class.unionByName(
        _count_sources_outside_largest_set(edge_counts, profiles, dest_classes),
        allowMissingColumns=True,
    )
    per_class = _sum_counts(per_class, "src_set", "property", "dest_class")
    summary = lookup(
        per_class, classes.toDF("src_set", "src_class"), "src_set", "inner"
    )
    totals = edges.groupBy("property").agg(F.expr("count(*) AS n_all"))
    return lookup(
        _sum_counts(summary, "src_class", "property", "dest_class"), totals, "property"
    ).selectExpr(
        "src_class",
        "property",
        "dest_class",
        *_COUNT_COLUMNS,
        "n_relationships / n_all AS share",
    )


def class_relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the graph schema: which classes each property connects, and how often."""
    return summarise_classes(read_relationships(spark, data_dir))
