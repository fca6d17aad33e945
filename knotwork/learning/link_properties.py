"""Predict the property of a page link, training on the links that have a matching relationship."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.audits.links import compare_links_with_relationships
from knotwork.learning.classifier import (
    as_label,
    classify,
    most_frequent_values,
    train_and_classify,
)
from knotwork.learning.evaluation import is_held_out
from knotwork.operators.claims import INSTANCE_OF, facts
from knotwork.operators.items import ItemGraph, read_graphs
from knotwork.operators.keyed import lookup
from knotwork.operators.links import PageGraph
from knotwork.scratch import new_folder, store

N_PROPERTIES = 20

_TOKENS = """
    concat(
        array(concat_ws(' ', 'src class', src_class), concat_ws(' ', 'dest class', dest_class),
              concat_ws(' ', 'classes', src_class, dest_class),
              concat_ws(' ', 'src class and use', src_class, array_max(dest_uses).property),
              concat_ws(' ', 'main use', array_max(dest_uses).property)),
        transform(src_uses, use -> 'src has ' || use.property),
        transform(dest_uses, use -> concat_ws(' ', 'dest of', use.property, least(floor(log(4, use.n)), 2))),
        transform(coalesce(answers, array()), answer -> 'answered by ' || answer))
"""


def _linked_pairs(pages: PageGraph, items: ItemGraph) -> DataFrame:
    """Return `src`, `dest`, `role` and `property` for linked item pairs with at most one property."""
    pairs = compare_links_with_relationships(pages, items).filter(
        "n_links > 0 AND n_properties <= 1"
    )
    role = (
        F.when(F.isnull("property"), "unexplained")
        .when(is_held_out("src"), "held_out")
        .otherwise("training")
    )
    return store(pairs.select("src", "dest", role.alias("role"), "property"))


def _describe(pairs: DataFrame, known_triples: DataFrame) -> DataFrame:
    """Add feature `tokens` from the distinct `known_triples`: classes, property usage and reverse relationships.

    To avoid label leakage, a training pair's own relationship is excluded from its features, so it looks like an
    unexplained pair. A held-out pair's relationship is not in `known_triples`, and its property is never used.
    """
    features = pairs.withColumn(
        "own_property", F.expr("if(role = 'training', property, NULL)")
    )
    for endpoint in ("src", "dest"):
        usage_counts = known_triples.groupBy(endpoint, "property").agg(
            F.expr("count(*) AS n")
        )
        usage_counts = usage_counts.groupBy(endpoint).agg(
            F.expr("collect_list(struct(n, property)) AS uses")
        )
        leave_one_out_sql = "transform(uses, use -> struct(use.n - int(use.property <=> own_property) AS n, use.property))"
        adjusted_counts = F.expr(
            f"coalesce(filter({leave_one_out_sql}, use -> use.n > 0), array())"
        )
        features = (
            lookup(features, usage_counts, endpoint)
            .withColumn(f"{endpoint}_uses", adjusted_counts)
            .drop("uses")
        )
    classes = (
        known_triples.filter(F.col("property") == INSTANCE_OF)
        .groupBy("src")
        .agg(F.min("dest"), F.max("dest"))
    )
    features = lookup(features, classes.toDF("src", "first_class", "last_class"), "src")
    features = lookup(
        features, classes.toDF("dest", "dest_class", "spare").drop("spare"), "dest"
    )
    reverse_edges = (
        known_triples.groupBy("dest", "src")
        .agg(F.collect_list("property"))
        .toDF("src", "dest", "answers")
    )
    return (
        features.join(reverse_edges, ["src", "dest"], "left")
        .withColumn(
            "src_class",
            F.expr("coalesce(nullif(first_class, dest), nullif(last_class, dest))"),
        )
        .selectExpr(*pairs.columns, f"{_TOKENS} AS tokens")
    )


def predict_link_properties(
    pages: PageGraph, items: ItemGraph, folder: str
) -> DataFrame:
    """Train a classifier, save it and its report in `folder`, and predict for held-out and unexplained links."""
    pairs = _linked_pairs(pages, items)
    known_triples = store(
        items.relationships.distinct().join(
            pairs.filter("role = 'held_out'"), ["src", "dest"], "anti"
        )
    )
    labels = most_frequent_values(
        pairs.filter("role = 'training'"), "property", N_PROPERTIES
    )
    examples = (
        _describe(pairs, known_triples)
        .withColumn("truth", as_label("property", labels))
        .drop("property")
    )
    predictions = train_and_classify(store(examples), folder)
    return predictions.toDF(
        "src", "dest", "role", "true_property", "predicted_property", "confidence"
    )


def score_link_properties(pages: PageGraph, items: ItemGraph, folder: str) -> DataFrame:
    """Predict properties for the unexplained links of later dumps with the model saved in `folder`."""
    links = _describe(
        _linked_pairs(pages, items).filter("role = 'unexplained'"),
        store(items.relationships.distinct()),
    )
    predictions = classify(PipelineModel.load(f"{folder}/model"), links)
    return predictions.selectExpr(
        "src", "dest", "predicted AS predicted_property", "confidence"
    )


def link_property_prediction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the property of each held-out link and each page link without a matching relationship."""
    return predict_link_properties(
        *read_graphs(spark, data_dir, facts()),
        folder or new_folder(spark, "link-model"),
    )
