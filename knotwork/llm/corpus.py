"""Helpers for reading corpus tables, deduplicating documents and materialising intermediate results."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.scratch import store_measured
from knotwork.session import configure, override_settings
from knotwork.sources.tables import table_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: documents, pages, conversations or benchmark."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def materialise_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write an intermediate table, clean up its shuffle files, and return it with the aggregate metrics."""
    with override_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return store_measured(df, rows_written=F.count("*"), **aggregates)


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    table, metrics = materialise_with_metrics(df)
    return table, metrics["rows_written"]


def materialise(df: DataFrame) -> DataFrame:
    return materialise_with_metrics(df)[0]


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per document id, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Among rows with the same id, the
    one with the lexicographically greatest text is kept. Only ids are shuffled unless there are
    duplicates.
    """
    configure(df.sparkSession)
    valid_rows = df.filter(F.col(key).isNotNull())
    duplicate_ids, n_duplicates = materialise_with_count(
        valid_rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if not n_duplicates:
        return valid_rows
    row = F.struct("*")
    deduplicated = (
        valid_rows.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("row"))
        .select("row.*")
    )
    return valid_rows.join(
        duplicate_ids, valid_rows[key] == duplicate_ids[key], "left_anti"
    ).unionByName(deduplicated)


def document_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated with `deduplicate_by_id`. Null text becomes an empty string."""
    return deduplicate_by_id(
        documents.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a shuffle hash join with the document texts.

    The build side grows with the corpus, so each task hashes its own partition. The texts need no sort.
    """
    return df.hint("shuffle_hash")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`."""
    documents = deduplicate_by_id(documents)
    ids = hint_shuffle_hash(materialise(excluded.select("doc_id")))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def with_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join `findings` as a nullable struct column. Return the result and the column's unique name."""
    findings_col = f"findings_{uuid4().hex}"
    structs = hint_shuffle_hash(
        materialise(findings).select(F.struct("*").alias(findings_col))
    )
    return (
        deduplicate_by_id(documents).join(
            structs, F.col("doc_id") == F.col(f"{findings_col}.doc_id"), "left"
        ),
        findings_col,
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
    )
