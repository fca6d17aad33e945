"""Base class for streaming jobs, providing idempotent micro-batch processing and archive replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knotwork.incremental.table import KeyedTable, deduplicate_across_batches
from knotwork.scratch import scratch_scope, store
from knotwork.session import run_concurrently
from knotwork.sources.feeds import DEFAULT_BATCHES, FeedReplay


class StreamJob(ABC):
    """A streaming query that stores its outputs and checkpoint under `folder`.

    After a restart, Spark retries the unfinished batch with the same batch ID. `apply` must therefore be
    idempotent: it reads stored tables as of before the batch, and writes each output once per batch ID.

    Edits can arrive days late and must not be dropped, so a watermark could never evict state. These jobs
    therefore avoid the state store and keep all state in tables, where a batch reads only the buckets it touches.
    """

    # Names of the dumps or feeds passed to `transform`, in argument order.
    inputs: tuple[str, ...] = ("entity_edits",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the outputs. `batch_id` starts at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output. At least one batch must have been applied."""

    def new_revisions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate by `rev_id` across batches. Revisions arrive nearly in order, so state is clustered by it."""
        return deduplicate_across_batches(
            KeyedTable(self.spark, f"{self.folder}/seen", ["rev_id"], "rev_id >> 20"),
            batch_id,
            batch_df,
        )

    def _take(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Materialise the batch to run the streaming operators exactly once, and read it back in the
        # session that has adaptive joins enabled.
        with scratch_scope(self.spark):
            self.apply(store(batch_df, reader=self.spark), epoch_id + 1)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. `trigger` takes `DataStreamWriter.trigger` options, e.g. `availableNow=True`."""
        return self._start(
            self.transform(*streams), trigger or {"processingTime": "0 seconds"}
        )

    def _start(self, stream_df: DataFrame, trigger: dict) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(self._take).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def replay(self, data_dir: str, n_batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Replay the archived inputs in `n_batches` batches, restarting the query for each, and return `result`."""
        feed_factories = [
            partial(FeedReplay, self.spark, data_dir, name, n_batches)
            for name in self.inputs
        ]
        feeds = run_concurrently(self.spark, *feed_factories)
        stream_df = self.transform(*(feed.stream for feed in feeds))
        for batch_index in range(n_batches):
            for feed in feeds:
                feed.deliver(batch_index)
            self._start(stream_df, {"availableNow": True}).awaitTermination()
        return self.result()
