"""A classifier over sets of text `tokens`, shared by the class and property prediction models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.learning.evaluation import write_report
from knotwork.scratch import store_measured
from knotwork.session import run_concurrently

# Catch-all label for values outside the most frequent ones.
OTHER_LABEL = "other"

N_FEATURES = 1 << 12
MAX_ITERATIONS = 20
REGULARISATION = 1e-4


def most_frequent_values(df: DataFrame, column: str, limit: int) -> list[str]:
    """Return the most frequent values of a column, breaking ties in code point order."""
    return [
        row[column]
        for row in df.groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .take(limit)
    ]


def as_label(column: str, labels: list[str]) -> Column:
    """Map values that are not in `labels` to "other", preserving nulls."""
    return F.when(F.col(column).isin(labels), F.col(column)).when(
        F.isnotnull(column), OTHER_LABEL
    )


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace `tokens` with the `predicted` label and its probability as `confidence`."""
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return (
        model.transform(df).select(*df.columns, "predicted", confidence).drop("tokens")
    )


def _fit(training_set: DataFrame, labels: list[str]) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    indexed = training_set.select(
        "tokens", (F.array_position(F.lit(labels), F.col("truth")) - 1).alias("label")
    )
    regression = LogisticRegression(
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        standardization=False,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel(
        [hashing_tf, regression.fit(hashing_tf.transform(indexed)), label_decoder]
    )


def train_and_classify(examples: DataFrame, folder: str) -> DataFrame:
    """Train on rows whose `role` is "training" to predict `truth` from `tokens`, and classify the remaining rows.

    `examples` should already be materialized. The model is saved to `folder`/model for use with
    `PipelineModel.load` and `classify`. The report compares its accuracy on the "held_out" split with a
    majority-class baseline. With fewer than two labels, no model is trained or saved and the baseline is used.
    """
    training_set = examples.filter("role = 'training'")
    scoring_set = examples.filter("role != 'training'")
    labels = [
        row.truth
        for row in training_set.groupBy("truth")
        .count()
        .orderBy(F.desc("count"), "truth")
        .collect()
    ]
    majority_label = labels[0] if labels else OTHER_LABEL

    def held_out_accuracy(prediction: Column) -> Column:
        return F.avg(
            F.when(
                F.col("role") == "held_out", (prediction == F.col("truth")).cast("int")
            )
        )

    def evaluate(predictions: DataFrame) -> DataFrame:
        stored_predictions, metrics = store_measured(
            predictions,
            n_held_out=F.expr("count_if(role = 'held_out')"),
            accuracy=held_out_accuracy(F.col("predicted")),
            constant_guess_accuracy=held_out_accuracy(F.lit(majority_label)),
        )
        write_report(examples.sparkSession, folder, metrics)
        return stored_predictions

    if len(labels) < 2:
        baseline_columns = {
            "predicted": F.lit(majority_label),
            "confidence": F.lit(1.0 if labels else 0.0),
        }
        return evaluate(scoring_set.withColumns(baseline_columns).drop("tokens"))
    model = _fit(training_set, labels)
    jobs = (
        lambda: evaluate(classify(model, scoring_set)),
        lambda: model.save(f"{folder}/model"),
    )
    return run_concurrently(examples.sparkSession, *jobs)[0]
