"""A Parquet table that supports upserts and deletes in numbered batches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.files import HadoopFiles
from knotwork.operators.keyed import lookup
from knotwork.scratch import store

# A commit that would exceed this many layers compacts the table into a single layer.
MAX_LAYERS = 16

# Target bucket size. A layer uses enough buckets to stay below it: a power of two, capped at `MAX_BUCKETS`.
BUCKET_BYTES = 64 << 20
MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class _Layer:
    path: str
    schema: StructType
    n_buckets: int


class KeyedTable:
    """A merge-on-read table. Each batch adds a layer (a folder) that supersedes earlier rows with the same key.

    Write cost therefore scales with the batch, not the table. Each layer is hash-bucketed by `cluster_by`, a SQL
    expression over the keys that defaults to the first key. Key lookups read only the matching buckets;
    clustering by a time or revision range keeps a batch's keys in few buckets.

    Commits are atomic and idempotent: an already committed batch id is skipped, so retrying a batch is safe.
    Batches must come from a single writer in increasing order. Once the batch that wrote the latest "-all"
    folder has finished, earlier folders are no longer read; deleting them is up to the table's owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._cluster = cluster_by or self.keys[0]
        self._spark = spark
        self._files = HadoopFiles(spark)

    def _paths(self, before: int | None = None) -> dict[int, str]:
        """Return the active layer paths by batch id, oldest first."""
        paths = {}
        for name in self._files.names(self.folder):
            batch_id, _, kind = name.partition("-")
            if before is None or int(batch_id) < before:
                paths = ({} if kind == "all" else paths) | {
                    int(batch_id): f"{self.folder}/{name}"
                }
        return paths

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch has been committed, considering only ids below `before` if given."""
        return bool(self._paths(before))

    def next_batch(self) -> int:
        return max(self._paths(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of just before batch `before`.

        `matching` filters on a subset of the key columns, which must include those used in `cluster_by`.
        """
        if not (paths := self._paths(before)):
            raise FileNotFoundError(f"{self.folder} holds no batch yet")
        return self._resolve(self._open(paths, matching), matching).drop("_removed")

    def commit(
        self, batch_id: int, upserts: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in `upserts` and delete the keys in `removed`. Upserts take precedence."""
        if self.has(batch_id):
            return
        changes = upserts.withColumn("_removed", F.lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.selectExpr(*self.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        paths = self._paths()
        if len(paths) < MAX_LAYERS:
            self._write(batch_id, changes, "changes")
        else:
            self._write(
                batch_id, self._resolve(self._open(paths) | {batch_id: changes}), "all"
            )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        if not self.has(batch_id):
            self._write(batch_id, df.withColumn("_removed", F.lit(False)), "all")

    def _bucket(self, n_buckets: int) -> Column:
        return F.expr(f"pmod(xxhash64({self._cluster}), {n_buckets})")

    def _write(self, batch_id: int, df: DataFrame, kind: str) -> None:
        """Write a layer unbucketed to measure its size, then repartition it only if it exceeds one bucket."""
        with (
            self._files.creating(f"{self.folder}/{batch_id:012}-{kind}") as staging_dir,
            self._files.temporary_folder(staging_dir, "undealt") as unbucketed_dir,
        ):
            df.write.parquet(unbucketed_dir)
            n_buckets = min(
                1 << (self._files.size(unbucketed_dir) // BUCKET_BYTES).bit_length(),
                MAX_BUCKETS,
            )
            if n_buckets == 1:
                self._files.move(unbucketed_dir, f"{staging_dir}/bucket=0")
            else:
                unbucketed = self._spark.read.schema(df.schema).parquet(unbucketed_dir)
                bucketed = unbucketed.withColumn(
                    "bucket", self._bucket(n_buckets)
                ).hint("rebalance", "bucket")
                bucketed.sortWithinPartitions("bucket", *self.keys).write.parquet(
                    staging_dir, "append", partitionBy="bucket"
                )
            layout = {"schema": df.schema.jsonValue(), "n_buckets": n_buckets}
            self._files.write_text(f"{staging_dir}/_layout", json.dumps(layout))

    def _describe(self, path: str) -> _Layer:
        layout = json.loads(self._files.read_text(f"{path}/_layout"))
        return _Layer(path, StructType.fromJson(layout["schema"]), layout["n_buckets"])

    def _open(
        self, paths: dict[int, str], matching: DataFrame | None = None
    ) -> dict[int, DataFrame]:
        """Read each layer, pruning buckets that cannot contain the keys in `matching`."""
        layers = {batch_id: self._describe(path) for batch_id, path in paths.items()}
        bucket_ids = range(
            max_buckets := max(layer.n_buckets for layer in layers.values())
        )
        if matching is not None and max_buckets > 1:
            bucket_ids = (
                matching.select(self._bucket(max_buckets))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )
        layer_dfs = {}
        for batch_id, layer in layers.items():
            names = {
                f"bucket={bucket % layer.n_buckets}" for bucket in bucket_ids
            } & set(self._files.names(layer.path))
            layer_dfs[batch_id] = self._spark.read.schema(layer.schema).parquet(
                *(f"{layer.path}/{name}" for name in names)
            )
        return layer_dfs

    def _resolve(
        self, layers: dict[int, DataFrame], matching: DataFrame | None = None
    ) -> DataFrame:
        base, *deltas = (
            df.withColumn("_batch", F.lit(batch_id)) for batch_id, df in layers.items()
        )
        df = reduce(DataFrame.unionByName, deltas, base)
        if matching is not None:
            df = lookup(df, matching.distinct(), matching.columns, "semi")
        if deltas:
            # Aggregate only the changed keys. As long as they are few, the base is filtered without a shuffle.
            latest_batches = (
                reduce(DataFrame.unionByName, deltas)
                .groupBy(*self.keys)
                .agg(F.expr("max(_batch) AS _newest"))
            )
            df = lookup(df, latest_batches, self.keys).filter(
                "_newest IS NULL OR _batch = _newest"
            )
        return df.filter("NOT _removed").select(*base.columns).drop("_batch")


def deduplicate_across_batches(
    seen: KeyedTable, batch_id: int, df: DataFrame
) -> DataFrame:
    """Materialize and return one row per key not seen in an earlier batch, and record those keys in `seen`."""
    new_rows = df.dropDuplicates(seen.keys)
    if seen.exists(before=batch_id):
        new_rows = new_rows.join(
            seen.read(before=batch_id, matching=df.select(*seen.keys)),
            seen.keys,
            "anti",
        )
    new_rows = store(new_rows)
    seen.commit(batch_id, new_rows.select(*seen.keys))
    return new_rows


def add_to_totals(table: KeyedTable, batch_id: int, amounts: DataFrame) -> None:
    """Add each non-key column of `amounts` to the stored total for its key."""
    if table.exists(before=batch_id):
        amounts = amounts.unionByName(
            table.read(before=batch_id, matching=amounts.select(*table.keys))
        )
    sums = [
        F.sum(name).alias(name) for name in amounts.columns if name not in table.keys
    ]
    table.commit(batch_id, amounts.groupBy(*table.keys).agg(*sums))
