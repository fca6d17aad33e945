"""Approximate weight quantiles per class, using quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import facts
from knotwork.operators.keyed import lookup
from knotwork.operators.weights import read_weighted_items

QUANTILES = (0.25, 0.5, 0.9, 0.99)

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 2_000


def estimate_weight_quantiles(
    members: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return the exact member count and approximate `weight` for each `class_id` and quantile."""
    levels = F.lit(list(quantiles))
    return (
        members.groupBy("class_id")
        .agg(
            F.expr("count(*) AS n_members"),
            F.percentile_approx("weight", levels, ACCURACY).alias("cuts"),
        )
        .select(
            "class_id",
            "n_members",
            F.explode(F.map_from_arrays(levels, "cuts")).alias("quantile", "weight"),
        )
        .select("class_id", "quantile", "n_members", "weight")
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weight thresholds that separate ordinary from prominent items in each class."""
    weighted_items, items = read_weighted_items(spark, data_dir, facts())
    return estimate_weight_quantiles(
        lookup(items.memberships, weighted_items, "id", "inner")
    )
