"""Readers for the archived inputs: one Parquet table per dump, feed and settings list, in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.session import configure

DUMPS = ("page_dump", "entity_dump")
LATER_DUMPS = ("page_dump_later", "entity_dump_later")

_EDIT_SCHEMA = "rev_id bigint, edited_at timestamp, sent_at timestamp"
SCHEMAS = {
    "page_dump": "line_no bigint, line string",
    "entity_dump": "line_no bigint, line string",
    "page_dump_later": "line_no bigint, line string",
    "entity_dump_later": "line_no bigint, line string",
    "page_edits": f"{_EDIT_SCHEMA}, op string, editor string, line string",
    "entity_edits": f"{_EDIT_SCHEMA}, entity_id string, op string, editor string, line string",
    "build_profiles": "profile string, languages string, tolerance double",
}

# Session setting for archives with fewer row groups than cores. If unset, lines are parsed without repartitioning.
PARSE_PARTITIONS_CONF = "spark.knotwork.parsePartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for parsing, repartitioning it if the session sets `PARSE_PARTITIONS_CONF`."""
    df = read_table(spark, data_dir, name)
    n_partitions = int(spark.conf.get(PARSE_PARTITIONS_CONF, "0"))
    # Hash partitioning on a unique key avoids the sort that round-robin partitioning requires.
    unique_key = ["line_no"] if "line_no" in df.columns else []
    return df.repartition(n_partitions, *unique_key) if n_partitions else df
