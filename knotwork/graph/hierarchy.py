"""Transitive closure and rollups of the class hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import SUBCLASS_OF, facts, read_relationships, related_by
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.weights import read_weighted_items
from knotwork.scratch import store, store_measured


def transitive_closure(steps: DataFrame) -> DataFrame:
    """Return `class_id`, `ancestor_id` and the shortest path length `depth`, given distinct (child, parent) pairs.

    The covered depth doubles each iteration: any longer shortest path starts with one of exactly that depth.
    """
    closure = store(steps.toDF("class_id", "ancestor_id").withColumn("depth", F.lit(1)))
    covered_depth = 1
    while True:
        prefixes = closure.filter(f"depth = {covered_depth}").toDF(
            "class_id", "via", "leg"
        )
        extended = lookup(
            prefixes, closure.withColumnRenamed("class_id", "via"), "via", "inner"
        )
        paths = closure.union(
            extended.selectExpr("class_id", "ancestor_id", "leg + depth")
        )
        shortest = paths.groupBy("class_id", "ancestor_id").agg(
            F.expr("min(depth) AS depth")
        )
        closure, metrics = store_measured(shortest, deepest=F.max("depth"))
        covered_depth *= 2
        if metrics["deepest"] != covered_depth:
            return closure


def ancestors_including_self(classes: DataFrame, steps: DataFrame) -> DataFrame:
    """Pair each of the distinct `class_id`s with itself and all its superclasses as `ancestor_id`.

    The covered depth doubles each iteration, using `jumps` of exactly that length. Intermediate classes store
    only those jumps, which in a tree is one row per class.
    """
    jumps = store(steps.toDF("ancestor_id", "further"))
    ancestors, previous_metrics = store_measured(
        classes.selectExpr("class_id", "class_id AS ancestor_id"), n=F.count("*")
    )
    while True:
        extended = lookup(ancestors, jumps, "ancestor_id", "inner").select(
            "class_id", "further"
        )
        ancestors, metrics = store_measured(
            ancestors.union(extended).distinct(), n=F.count("*")
        )
        if metrics == previous_metrics:
            return ancestors
        doubled = lookup(
            jumps.toDF("start", "ancestor_id"), jumps, "ancestor_id", "inner"
        )
        jumps = store(doubled.selectExpr("start AS ancestor_id", "further").distinct())
        previous_metrics = metrics


def flag_cycles(closure: DataFrame) -> DataFrame:
    """Add `in_cycle`: whether the class is also reachable from the ancestor."""
    reversed_pairs = closure.selectExpr(
        "ancestor_id AS class_id", "class_id AS ancestor_id", "true AS in_cycle"
    )
    return closure.join(reversed_pairs, ["class_id", "ancestor_id"], "left").fillna(
        {"in_cycle": False}
    )


def roll_up_class_weights(items: ItemGraph, item_weights: DataFrame) -> DataFrame:
    """Return each class's direct member count, plus its item counts and total weight including subclasses.

    Single-class items are pre-aggregated before the join to ancestors. Multi-class items are joined
    individually to avoid double counting them in a common ancestor.
    """
    latest_items = items.latest_items().join(
        item_weights.select("id", "weight"), "id", "left"
    )
    item_stats = (
        items.memberships.groupBy("id")
        .agg(F.expr("count(*) AS n_classes"))
        .join(latest_items, "id")
    )
    member_groups = store(
        lookup(items.memberships, item_stats, "id", "inner")
        .groupBy(
            "class_id",
            F.expr("if(n_classes = 1, 'class ' || class_id, 'item ' || id) AS party"),
        )
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count(weight) AS n_weighted"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
        )
    )
    ancestors = ancestors_including_self(
        member_groups.select("class_id").distinct(),
        related_by(items.relationships, SUBCLASS_OF),
    )
    return (
        lookup(member_groups, ancestors, "class_id", "inner")
        .groupBy("ancestor_id", "party", "n_items", "n_weighted", "weight")
        .agg(F.expr("any(class_id = ancestor_id) AS is_direct"))
        .groupBy(F.expr("ancestor_id AS class_id"))
        .agg(
            F.expr("sum(if(is_direct, n_items, 0)) AS n_direct"),
            F.expr("sum(n_items) AS n_members"),
            F.expr("sum(n_weighted) AS n_weighted"),
            F.expr("sum(weight) AS total_weight"),
        )
    )


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all superclasses of each class, with cycles flagged."""
    return flag_cycles(
        transitive_closure(related_by(read_relationships(spark, data_dir), SUBCLASS_OF))
    )


def class_weight_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and total weight for each class, including all its subclasses."""
    item_weights, items = read_weighted_items(spark, data_dir, facts())
    return roll_up_class_weights(items, item_weights)
