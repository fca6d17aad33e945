"""Estimate weights for items without an English page, training on the items that have one."""

from __future__ import annotations

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import keys_at
from knotwork.learning.evaluation import is_held_out, write_report
from knotwork.operators.claims import facts
from knotwork.operators.items import ItemGraph
from knotwork.operators.languages import SECTIONS, get_site_key
from knotwork.operators.weights import DEFAULT_WEIGHT, read_weighted_items
from knotwork.scratch import new_folder, store_measured

FEATURES = [*SECTIONS, "dests", "sources", "many_sources"]
REGULARISATION = 1e-3


def section_sizes() -> list[Column]:
    """Count the keys in each section, excluding the English link because only weighted items have one."""
    return [
        F.size(F.array_remove(keys_at(section), get_site_key("en"))).alias(section)
        for section in SECTIONS
    ]


def _describe(items: ItemGraph) -> DataFrame:
    """Return `id` and `FEATURES` for each latest item: log-transformed section sizes and neighbour counts."""
    neighbour_counts = (
        items.relationships.filter("src != dest")
        .select("src", "dest")
        .distinct()
        .selectExpr("stack(2, src, true, dest, false) AS (id, is_src)")
        .groupBy("id")
        .agg(
            F.expr("count_if(is_src) AS dests"),
            F.expr("count_if(NOT is_src) AS sources"),
        )
    )
    counts = (
        items.latest_items(*SECTIONS).join(neighbour_counts, "id", "left").fillna(0)
    )
    # A second, rescaled in-degree feature lets the linear model fit a different slope for hubs.
    counts = counts.withColumn("many_sources", F.col("sources") / 10)
    return counts.select("id", *(F.log1p(name).alias(name) for name in FEATURES))


def _predict_weights(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("estimated_weight", F.exp("prediction"))


def estimate_weights(
    items: ItemGraph, weighted_items: DataFrame, folder: str
) -> DataFrame:
    """Fit a regression on log weight, save the model and its report in `folder`, and return the estimates.

    `items` needs `facts()` and `section_sizes()`. The result covers the held-out and the unweighted items.
    """
    role = (
        F.when(F.isnull("true_weight"), "unweighted")
        .when(is_held_out("id"), "held_out")
        .otherwise("training")
    )
    features = _describe(items).join(
        weighted_items.selectExpr("id", "weight AS true_weight"), "id", "left"
    )
    examples, label_stats = store_measured(
        features.withColumns({"role": role, "label": F.log("true_weight")}),
        mean=F.expr("avg(if(role = 'training', label, NULL))"),
    )
    to_predict = examples.filter("role != 'training'")
    if label_stats["mean"] is None:
        log_baseline = log(DEFAULT_WEIGHT)
        estimates = to_predict.withColumn("estimated_weight", F.lit(DEFAULT_WEIGHT))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        training = assembler.transform(examples.filter("role = 'training'"))
        model = PipelineModel(
            [
                assembler,
                LinearRegression(solver="normal", regParam=REGULARISATION).fit(
                    training
                ),
            ]
        )
        model.save(f"{folder}/model")
        log_baseline = label_stats["mean"]
        estimates = _predict_weights(model, to_predict)

    def held_out_rmse(log_estimate: Column) -> Column:
        return F.sqrt(
            F.avg(
                F.when(
                    F.col("role") == "held_out",
                    (log_estimate - F.log("true_weight")) ** 2,
                )
            )
        )

    result, metrics = store_measured(
        estimates.select("id", "role", "true_weight", "estimated_weight"),
        n_held_out=F.expr("count_if(role = 'held_out')"),
        log_error=held_out_rmse(F.log("estimated_weight")),
        constant_guess_log_error=held_out_rmse(F.lit(log_baseline)),
    )
    write_report(result.sparkSession, folder, metrics)
    return result


def score_weights(items: ItemGraph, folder: str) -> DataFrame:
    """Estimate a weight for every latest item of a later dump with the model saved in `folder`."""
    return _predict_weights(
        PipelineModel.load(f"{folder}/model"), _describe(items)
    ).select("id", "estimated_weight")


def item_weight_estimate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate weights for items without an English page, and for held-out items as validation."""
    weighted_items, items = read_weighted_items(
        spark, data_dir, facts(), *section_sizes()
    )
    return estimate_weights(
        items, weighted_items, folder or new_folder(spark, "weight-model")
    )
