"""Run Python transforms inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.llm.arrays import chunk_ranges
from knotwork.workers import ship_library

# Small enough for the arrays derived from one block to stay in the CPU cache.
BLOCK_BYTES = 512 << 10
BATCH_BYTES = 4 << 20

# A transform yields output batches, each given as one sequence of values per output column.
BatchTransform = Callable[[pa.RecordBatch], Iterable[Sequence]]


def configure_arrow_batches(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _to_record_batches(
    results: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        if len(columns[0]):
            yield pa.record_batch(list(columns), schema=schema)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], sized_by: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch[sized_by]
        sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
        for start, end in chunk_ranges(sizes.fill_null(0).to_numpy(), block_bytes):
            yield batch[start:end]


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `transform` to each partition, passed as an iterator over blocks of whole rows.

    Blocks are sized by the `sized_by` column, which holds either a row's content or its size.
    """
    configure_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(
            transform(_split_into_blocks(batches, sized_by, block_bytes)), arrow_schema
        ),
        schema,
    )


def map_blocks(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `transform` to each block independently."""
    return map_partitions(
        df,
        lambda blocks: chain.from_iterable(map(transform, blocks)),
        schema,
        sized_by,
        block_bytes,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Group by `keys` and apply `transform` to each group. The caller must ensure that every group fits in memory."""
    configure_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_group(group):
        batch = pa.record_batch(
            [column.combine_chunks() for column in group.columns], group.column_names
        )
        return pa.Table.from_batches(
            _to_record_batches(transform(batch), arrow_schema), arrow_schema
        )

    # Repartition explicitly, or Spark would reuse an upstream join's partitioning on the first key and put all
    # groups that share that key in one task.
    return df.repartition(*keys).groupBy(*keys).applyInArrow(transform_group, schema)
