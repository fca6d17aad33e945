"""Build properties, relationships and weighted items from two text dumps, and write them to disk and Kafka topics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from knotwork.audits.validation import raise_on_fatal_problems
from knotwork.files import HadoopFiles
from knotwork.operators.languages import parse_languages
from knotwork.plans.manifest import BuildOutput
from knotwork.plans.records import BuildProfile, GraphRecords
from knotwork.plans.settings import OUTPUTS, BuildSettings
from knotwork.scratch import scratch_scope
from knotwork.sinks.folders import to_json_records, read_records
from knotwork.sources.text import read_dump

log = logging.getLogger(__name__)


def build(
    spark: SparkSession,
    settings: BuildSettings,
    outputs: Sequence[str] = OUTPUTS,
    resume: bool = False,
) -> dict[str, int]:
    """Quarantine rejected lines, then write each of `outputs` and publish it if brokers are configured.

    Output folders must not exist unless `resume` is set. When resuming, completed outputs from a build with the
    same settings are left unchanged, and only what is missing is written or published. Returns the number of
    the run that completed each output; runs that completed nothing are not counted.
    """
    settings.check(outputs)
    fs = HadoopFiles(spark)
    output_names = ["rejected", *(name for name in OUTPUTS if name in outputs)]
    targets = {
        name: BuildOutput(fs, settings.folder(name), settings.describe())
        for name in output_names
    }
    if not resume:
        for target in targets.values():
            fs.require_absent(target.folder)
    completed_runs = {
        name: target.finished_in_run() for name, target in targets.items()
    }
    run_number = 1 + max(number or 0 for number in completed_runs.values())

    profile = BuildProfile(parse_languages(settings.languages), settings.tolerance)
    with scratch_scope(spark):
        pending_outputs = [name for name in output_names if not completed_runs[name]]
        records = (
            _parse_dumps(spark, settings, profile, pending_outputs)
            if pending_outputs
            else None
        )
        if not completed_runs["rejected"]:
            rejected = records.rejected_lines()
            if settings.strict:
                raise_on_fatal_problems(rejected)
            targets["rejected"].write(to_json_records(rejected), run_number)
        for name in output_names[1:]:
            target = targets[name]
            if not completed_runs[name]:
                target.write(records.of(name, profile), run_number)
                log.info("wrote %s to %s", name, target.folder)
            if settings.topics.brokers and not target.is_published():
                settings.topics.publish(name, read_records(spark, target.folder))
                target.mark_published()
                log.info("published %s", name)
    return {name: completed_runs[name] or run_number for name in output_names[1:]}


def _parse_dumps(
    spark: SparkSession,
    settings: BuildSettings,
    profile: BuildProfile,
    outputs: list[str],
) -> GraphRecords:
    page_lines = (
        read_dump(spark, settings.paths("page_dump")) if settings.page_dump else None
    )
    return GraphRecords(
        page_lines, read_dump(spark, settings.paths("entity_dump")), [profile], outputs
    )
