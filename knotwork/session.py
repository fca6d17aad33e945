"""Required Spark session settings and session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 4

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default such a line would fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Joins have no broadcast hints: adaptive query execution measures both sides and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance-only settings that must be set at application startup.
STARTUP_SETTINGS = {
    # A job compiles more classes than the default cache size of 100, and reuses them across iterations and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session. Every reader in `knotwork.sources` calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark`, overridden by `settings`. Both share executors and caches."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if inherited_settings.get(name) != value:
            # The session config can include application-level settings, which cannot be set per session.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session so that it executes with that session's settings."""
    # A union uses the session of its first input, and the optimiser prunes empty inputs.
    return (
        spark.range(1)
        .where("false")
        .drop("id")
        .unionByName(df, allowMissingColumns=True)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that must not be coalesced because the next stage is compute-heavy."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently under the caller's job group, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results that is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
