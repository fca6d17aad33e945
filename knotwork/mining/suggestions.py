"""Suggest missing properties for an item based on property co-occurrence in other items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import claim_keys
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup, get_top_n_per_key
from knotwork.scratch import store, store_measured
from knotwork.session import get_shuffle_partitions

KEYS_PER_CHUNK = 256


def compute_rule_confidences(key_sets: DataFrame) -> DataFrame:
    """Compute association rule confidence as `score`: the fraction of items with `given` that also have `property`.

    `key_sets` contains distinct sets of `claim_keys` with their `n_items`. Large sets are chunked and
    repartitioned before being exploded into pairs, which spreads the work across tasks.
    """
    exploded_keys = key_sets.withColumn("given", F.explode("claim_keys"))
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("claim_keys"), F.lit(KEYS_PER_CHUNK))
    )
    pair_counts = (
        key_sets.withColumn("first", chunk_starts)
        .repartition(
            get_shuffle_partitions(key_sets.sparkSession), "first", "claim_keys"
        )
        .withColumn("given", F.explode(F.slice("claim_keys", "first", KEYS_PER_CHUNK)))
        .withColumn("property", F.explode("claim_keys"))
        .filter("property != given")
        .groupBy("given", "property")
        .agg(F.expr("sum(n_items) AS n_both"))
    )
    antecedent_counts = exploded_keys.groupBy("given").agg(
        F.expr("sum(n_items) AS n_given")
    )
    return lookup(pair_counts, antecedent_counts, "given").selectExpr(
        "given", "property", "n_both / n_given AS score"
    )


def suggest_properties(items: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top missing properties per item (`id`, `claim_keys`), ranked by highest rule confidence.

    Items with the same keys get the same suggestions, so each distinct key set is scored once. A set of n keys
    excludes fewer than n of a property's rules, so only the top n + `limit` are needed. Rules are joined in rank
    tiers that grow by a factor of 16, so small sets avoid joining the long rule lists that large sets require.
    """
    items, metrics = store_measured(
        items.filter("size(claim_keys) > 0"), widest=F.max(F.size("claim_keys"))
    )
    key_sets = store(
        items.groupBy("claim_keys").agg(
            F.expr("count(*) AS n_items"), F.expr("min(id) AS shape")
        )
    )
    order = [F.desc("score"), "property"]
    top_rules = get_top_n_per_key(
        compute_rule_confidences(key_sets),
        "given",
        order,
        (metrics["widest"] or 0) + limit,
    )
    top_rules = top_rules.withColumn("tier", F.expr("length(hex(place))"))
    tiers = key_sets.withColumn(
        "tier", F.expr(f"explode(sequence(1, length(hex(size(claim_keys) + {limit}))))")
    )
    scores = (
        lookup(
            tiers.withColumn("given", F.explode("claim_keys")),
            top_rules,
            ["given", "tier"],
            "inner",
        )
        .filter(
            f"place < size(claim_keys) + {limit} AND NOT array_contains(claim_keys, property)"
        )
        .groupBy("shape", "property")
        .agg(F.expr("max(score) AS score"))
    )
    suggestions = get_top_n_per_key(scores, "shape", order, limit).join(
        key_sets, "shape"
    )
    return lookup(items, suggestions, "claim_keys", "inner").select(
        "id", "place", "property", "score"
    )


def property_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most likely missing properties for each item."""
    return suggest_properties(
        ItemGraph.read(spark, data_dir, claim_keys()).latest_items("claim_keys")
    )
