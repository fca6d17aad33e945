"""File sinks whose output folders are created atomically and never overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knotwork.files import HadoopFiles
from knotwork.functions.documents import json_object


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object in the `record` column."""
    return df.select(json_object("*").alias("record"))


def write_records(
    records: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write the `record` column as JSON lines. Raises `FileExistsError` if the folder exists."""
    with HadoopFiles(records.sparkSession).creating(folder) as staging_dir:
        records.select("record").write.text(staging_dir, compression)


def append_records(records: DataFrame, folder: str, batch: int) -> str:
    """Write a numbered batch of records under `folder`, unless it already exists, and return its path."""
    path = f"{folder}/{batch:012}"
    if not HadoopFiles(records.sparkSession).exists(path):
        write_records(records, path)
    return path


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines under a folder into the `record` column."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).toDF(
        "record"
    )


def write_json(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as JSON lines and return a DataFrame that reads the output."""
    write_records(to_json_records(df), folder)
    return df.sparkSession.read.schema(df.schema).json(folder, mode="FAILFAST")


def write_table(df: DataFrame, folder: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as a Parquet table partitioned by `split_by` and return a DataFrame that reads the output."""
    with HadoopFiles(df.sparkSession).creating(folder) as staging_dir:
        df.write.partitionBy(*split_by).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
