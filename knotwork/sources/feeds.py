"""Streaming sources for dump files and edit feeds, and stream replay of archived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.scratch import new_folder
from knotwork.session import configure
from knotwork.sources.tables import DUMPS, SCHEMAS, read_lines
from knotwork.sources.text import LINE_EXPR, SINGLE_LINE_EXPR

DEFAULT_BATCHES = 3


def read_stream(spark: SparkSession, name: str, folder: str, **options) -> DataFrame:
    """Stream the files that arrive under a folder. `options` are passed to Spark's file source.

    "page_edits" and "entity_edits" are read as Parquet. Dumps are read as text, with columns `file` and `line`.
    """
    reader = configure(spark).readStream.options(recursiveFileLookup=True, **options)
    if name in DUMPS:
        return reader.text(folder, lineSep="\n").selectExpr(
            "_metadata.file_path AS file", LINE_EXPR
        )
    return reader.schema(SCHEMAS[name]).parquet(folder)


def batch_number(df: DataFrame, order_col: str, n_batches: int) -> Column:
    """Assign a zero-based batch number by splitting the timestamp or numeric `order_col` into equal-width buckets."""
    position = F.col(order_col).cast("double")
    low, high = df.agg(F.min(position), F.max(position)).first()
    if low == high:
        return F.lit(0)
    return F.least(
        F.floor((position - low) / (high - low) * n_batches), F.lit(n_batches - 1)
    )


class FeedReplay:
    """Replay an archived dump or feed as a stream, in batches ordered by `line_no` or `sent_at`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        n_batches: int = DEFAULT_BATCHES,
    ):
        self._files = HadoopFiles(spark)
        root = new_folder(spark, "replay")
        self._waiting = f"{root}/waiting"
        self._inbox = f"{root}/inbox"
        self._files.make_folder(self._inbox)
        df = read_lines(spark, data_dir, name)
        order_col, file_format = "sent_at", "parquet"
        if name in DUMPS:
            df = df.withColumn("line", F.expr(SINGLE_LINE_EXPR))
            order_col = "line_no"
            file_format = "text"
        batched_df = df.withColumn("delivery", batch_number(df, order_col, n_batches))
        batched_df.drop("line_no").write.save(
            self._waiting, file_format, partitionBy="delivery"
        )
        if not self._files.names(self._waiting):
            # Write one empty file for an empty table, so that the job still runs a batch and initialises its outputs.
            df.drop("line_no").write.save(f"{self._waiting}/delivery=0", file_format)
        self.stream = read_stream(spark, name, self._inbox)

    def deliver(self, batch_index: int) -> None:
        """Move a batch's files, if any, into the input folder of `stream`."""
        batch_dir = f"{self._waiting}/delivery={batch_index}"
        if self._files.exists(batch_dir):
            self._files.move(batch_dir, f"{self._inbox}/{batch_index}")
