"""Predict an item's class from its other claims and its neighbours."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import variant_as_text
from knotwork.learning.classifier import (
    as_label,
    classify,
    most_frequent_values,
    train_and_classify,
)
from knotwork.learning.evaluation import is_held_out
from knotwork.operators.claims import INSTANCE_OF, facts, relationships, statement_lists
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.scratch import new_folder, store
from knotwork.sources.tables import read_lines

N_CLASSES = 10
N_TOKENS = 1 << 16


def _stated_properties() -> Column:
    statements = F.flatten(statement_lists(without=INSTANCE_OF))
    properties = F.transform(
        statements, lambda statement: variant_as_text(statement["mainsnak"]["property"])
    )
    return F.array_remove(
        F.array_distinct(F.array_compact(properties)), INSTANCE_OF
    ).alias("stated")


def _read_items(entity_lines: DataFrame) -> ItemGraph:
    return ItemGraph(
        entity_lines,
        facts(),
        facts(without=INSTANCE_OF).alias("other_facts"),
        _stated_properties(),
    )


def _assign_splits(items: ItemGraph) -> DataFrame:
    """Return `id`, `role` (the dataset split) and `class_id` for the latest items with at most one class."""
    classes = items.memberships.groupBy("id").agg(
        F.expr("count(*) AS n"), F.expr("min(class_id) AS class_id")
    )
    split = (
        F.when(F.isnull("n"), "unclassed")
        .when(is_held_out("id"), "held_out")
        .otherwise("training")
    )
    eligible_items = (
        items.latest_items().join(classes, "id", "left").filter("n IS NULL OR n = 1")
    )
    return store(eligible_items.select("id", split.alias("role"), "class_id"))


def _describe(items: ItemGraph, splits: DataFrame, labels: list[str]) -> DataFrame:
    """Build examples with `id`, `role`, `truth` and feature `tokens`.

    Class statements enter the features only as the labels of neighbours in the training set. Tokens are hashed
    into `N_TOKENS` buckets before aggregation, which bounds the set size even for high-degree nodes.
    """
    labelled = splits.select("id", "role", as_label("class_id", labels).alias("truth"))
    training_labels = labelled.filter("role = 'training'").drop("role")
    edges = relationships(items.item_lines.selectExpr("id", "other_facts AS facts"))
    edges = edges.filter(f"property != '{INSTANCE_OF}' AND src != dest")
    for endpoint in ("src", "dest"):
        edges = lookup(
            edges, training_labels.toDF(endpoint, f"{endpoint}_class"), endpoint
        )
    neighbour_tokens = edges.selectExpr(
        """stack(4, src, concat_ws(' ', 'to', property, dest),
                    src, concat_ws(' ', 'to class', property, dest_class),
                    dest, concat_ws(' ', 'from', property),
                    dest, concat_ws(' ', 'from class', property, src_class)) AS (id, token)"""
    )
    property_tokens = items.item_lines.selectExpr("id", "explode(stated)")
    tokens = (
        neighbour_tokens.union(property_tokens)
        .groupBy("id")
        .agg(F.expr(f"collect_set(pmod(hash(token), {N_TOKENS})) AS tokens"))
    )
    return labelled.join(tokens, "id", "left").withColumn(
        "tokens", F.coalesce("tokens", F.array())
    )


def predict_classes(entity_lines: DataFrame, folder: str) -> DataFrame:
    """Train a model, save it and its report in `folder`, and predict classes for held-out and unlabelled items."""
    items = _read_items(entity_lines)
    splits = _assign_splits(items)
    labels = most_frequent_values(
        splits.filter("role = 'training'"), "class_id", N_CLASSES
    )
    predictions = train_and_classify(store(_describe(items, splits, labels)), folder)
    return predictions.toDF("id", "role", "true_class", "predicted_class", "confidence")


def score_classes(entity_lines: DataFrame, folder: str) -> DataFrame:
    """Predict classes for the unlabelled items in a later dump, using the model saved in `folder`."""
    model = PipelineModel.load(f"{folder}/model")
    items = _read_items(entity_lines)
    unlabelled = _describe(
        items, _assign_splits(items), model.stages[-1].getLabels()
    ).filter("role = 'unclassed'")
    return classify(model, unlabelled).selectExpr(
        "id", "predicted AS predicted_class", "confidence"
    )


def item_class_prediction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict classes for unlabelled items, and for held-out items to evaluate the model."""
    return predict_classes(
        read_lines(spark, data_dir, "entity_dump"),
        folder or new_folder(spark, "class-model"),
    )
