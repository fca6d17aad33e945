"""Materialise intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that feed an iterative algorithm are written as Parquet under `spark.checkpoint.dir`.
This truncates lineage, tolerates executor loss, enables column pruning downstream, and
gives the planner accurate sizes for choosing join strategies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from knotwork.files import HadoopFiles

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="knotwork-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint directory."""
    return f"{_scope_dir.get() or get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in the block. No result may depend on them afterwards."""
    with HadoopFiles(spark).temporary_folder(
        get_checkpoint_dir(spark), "scope"
    ) as folder:
        token = _scope_dir.set(folder)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def store(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialise `rows` as an intermediate table and read it back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_measured(
    rows: DataFrame, reader: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `store`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    table = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        reader,
    )
    return table, observation.get
