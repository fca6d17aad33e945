"""Skew-tolerant joins, deduplication, ranking and running totals by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.documents import optimiser_barrier
from knotwork.scratch import store, store_measured

Keys = str | Sequence[str]

SLICE_ROWS = 100


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to `table`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are read directly from the
    join's own shuffles. A side that was just grouped or joined on the key would reuse its partitioning and
    prevent that, so the key is wrapped in an optimiser barrier on both sides.
    """
    join_key = _normalize_keys(on)[0]
    opaque_key = optimiser_barrier(F.col(join_key))
    return rows.withColumn(join_key, opaque_key).join(
        table.withColumn(join_key, opaque_key), _normalize_keys(on), how
    )


def make_skew_join(table: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins a DataFrame to the materialised `table`, salting any hot keys in `table`.

    AQE splits a join by input size in bytes, not by output row count. The rows of a hot key are therefore
    hashed into salt buckets, and each matching row on the other side is replicated to all of those buckets.
    """
    hot_keys, metrics = store_measured(
        table.groupBy(key)
        .agg(F.expr(f"ceil(count(*) / {SLICE_ROWS}) AS n_slices"))
        .filter("n_slices > 1"),
        n_wide=F.count("*"),
    )
    if not metrics["n_wide"]:
        return lambda df: lookup(df, table, key, "inner")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            lookup(df, hot_keys, key)
            .fillna({"n_slices": 1})
            .withColumn("slice", F.expr(salt_expr))
            .drop("n_slices")
        )

    salted_table = add_salt(
        table, f"pmod(xxhash64({', '.join(table.columns)}), n_slices)"
    )
    all_salts_expr = "explode(sequence(0L, n_slices - 1))"
    return lambda df: lookup(
        add_salt(df, all_salts_expr),
        salted_table.hint("merge"),
        [key, "slice"],
        "inner",
    ).drop("slice")


def get_latest_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value per key, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in _normalize_keys(keys)]
    latest = df.groupBy(*_normalize_keys(keys)).agg(
        F.max_by(F.struct(*value_columns), order_by).alias("chosen")
    )
    return latest.select(*_normalize_keys(keys), "chosen.*")


def get_top_n_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `place`.

    Spark applies the row number limit within each partition before the shuffle, so a hot key shuffles at
    most `limit` rows per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_normalize_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def add_running_totals(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total of each amount per key, or over all rows if `keys` is empty.

    Rows are range partitioned into evenly sized blocks so that a large group spans many tasks. Each block is
    then offset by the totals of the preceding blocks. `order_by` must have no ties, and keys must not be null.
    """
    keys = _normalize_keys(keys)
    blocks = store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys or [F.lit(0)])
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy("block", *keys)
        .agg(
            *(
                F.sum(F.sum(amount)).over(offset_window).alias(name)
                for name, amount in amounts.items()
            )
        )
        .dropna(how="all", subset=list(amounts))
    )
    block_window = (
        Window.partitionBy("block", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(block_window) + F.coalesce(name, F.lit(0))
        for name, amount in amounts.items()
    }
    # Safe to broadcast: only a block's first group can start in an earlier block, so `offsets` has at most one row per block.
    return (
        blocks.join(F.broadcast(offsets), ["block", *keys], "left")
        .withColumns(totals)
        .drop("block")
    )
