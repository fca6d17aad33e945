"""Compare two builds as a data quality check before publishing the newer one."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.plans.build import build
from knotwork.plans.exports import unpack_dumps, read_output_records
from knotwork.plans.outputs import extract_record_fields
from knotwork.plans.settings import OUTPUTS
from knotwork.scratch import new_folder, store_measured
from knotwork.session import run_concurrently, create_literal_table
from knotwork.sinks.folders import to_json_records, write_records
from knotwork.sinks.topics import NO_BROKERS, KafkaTopics
from knotwork.sources.tables import DUMPS, LATER_DUMPS

log = logging.getLogger(__name__)

# Maximum relative weight change that goes unreported, and maximum fraction of an output's records that may be removed.
MAX_WEIGHT_SHIFT = 0.1
MAX_REMOVED_SHARE = 0.05

CHANGE_TYPES = ("added", "removed", "changed", "reweighted")
_COMPARISON_KEYS = ["output", "id", "dest", "property"]

RecordsByOutput = Mapping[str, DataFrame]


def compare_records(
    old: RecordsByOutput,
    new: RecordsByOutput,
    max_weight_shift: float = MAX_WEIGHT_SHIFT,
) -> DataFrame:
    """Return each comparison key in either build with its `change` (null if none), record counts and maximum weights.

    The records for each key are compared as multisets of JSON values, excluding item weights. Digests are
    shuffled instead of the full records.
    """
    tagged_records = [
        extract_record_fields(
            records, *_COMPARISON_KEYS, "digest", "weight"
        ).withColumn("is_new", F.lit(is_new))
        for records, is_new in ((old, False), (new, True))
    ]
    change_expr = f"""
        CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' WHEN differs THEN 'changed'
             WHEN abs(new_weight - old_weight) > double({max_weight_shift}) * abs(old_weight) THEN 'reweighted' END
    """
    return (
        reduce(DataFrame.union, tagged_records)
        .groupBy(*_COMPARISON_KEYS, "digest")
        .agg(
            F.expr("count_if(NOT is_new) AS in_old"),
            F.expr("count_if(is_new) AS in_new"),
            F.expr("max(weight) FILTER (WHERE NOT is_new) AS old_weight"),
            F.expr("max(weight) FILTER (WHERE is_new) AS new_weight"),
        )
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            F.expr("any(in_old != in_new) AS differs"),
            F.expr("sum(in_old) AS n_old"),
            F.expr("sum(in_new) AS n_new"),
            F.expr("max(old_weight) AS old_weight"),
            F.expr("max(new_weight) AS new_weight"),
        )
        .selectExpr(
            *_COMPARISON_KEYS,
            f"{change_expr} AS change",
            "n_old",
            "n_new",
            "old_weight",
            "new_weight",
        )
    )


def validate_and_publish(
    old: RecordsByOutput,
    new: RecordsByOutput,
    report_dir: str,
    topics: KafkaTopics = NO_BROKERS,
    max_weight_shift: float = MAX_WEIGHT_SHIFT,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Write the changes and their counts to `report_dir`, then publish `new` unless an output exceeds `max_removed_share`."""
    metric_exprs = {}
    for output in new:
        matches_output = F.col("output") == output
        metric_exprs[output] = F.count_if(matches_output & (F.col("n_old") > 0))
        metric_exprs |= {
            f"{output}_{change}": F.count_if(
                matches_output & (F.col("change") == change)
            )
            for change in CHANGE_TYPES
        }
    comparison, metrics = store_measured(
        compare_records(old, new, max_weight_shift), **metric_exprs
    )
    failed_outputs = [
        output
        for output in new
        if metrics[f"{output}_removed"] / max(metrics[output], 1) > max_removed_share
    ]
    changes = comparison.filter("change IS NOT NULL").withColumn(
        "blocked", F.col("output").isin(failed_outputs)
    )
    counts = [
        (output, change, metrics[f"{output}_{change}"], output in failed_outputs)
        for output in new
        for change in CHANGE_TYPES
    ]
    counts = create_literal_table(
        changes.sparkSession,
        counts,
        "output string, change string, n bigint, blocked boolean",
    )
    with HadoopFiles(changes.sparkSession).creating(report_dir) as staging_dir:
        write_records(to_json_records(changes), f"{staging_dir}/changes")
        write_records(to_json_records(counts), f"{staging_dir}/counts")
    if failed_outputs:
        log.warning(
            "the new build is held back: too many %s are gone; see %s",
            " and ".join(failed_outputs),
            report_dir,
        )
    else:
        for output, records in new.items():
            topics.publish(output, records)
    return changes


def _build_records(
    spark: SparkSession, data_dir: str, tables: tuple[str, str], folder: str
) -> RecordsByOutput:
    settings = unpack_dumps(spark, data_dir, OUTPUTS, folder, tables)
    build(spark, settings)
    return read_output_records(spark, settings)


def build_comparison(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    topics: KafkaTopics = NO_BROKERS,
    max_weight_shift: float = MAX_WEIGHT_SHIFT,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Build from the baseline and later dumps, report the differences, and publish the later build if it passes validation."""
    folder = folder or new_folder(spark, "comparison")
    run_build = partial(_build_records, spark, data_dir)
    old, new = run_concurrently(
        spark,
        partial(run_build, DUMPS, f"{folder}/old"),
        partial(run_build, LATER_DUMPS, f"{folder}/new"),
    )
    return validate_and_publish(
        old, new, f"{folder}/report", topics, max_weight_shift, max_removed_share
    )
