"""Export jobs that run on the archived dumps and return the records they wrote or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import DEFAULT_TOLERANCE
from knotwork.operators.languages import DEFAULT_LANGUAGES, Languages
from knotwork.plans.build import build
from knotwork.plans.outputs import extract_record_fields
from knotwork.plans.records import BuildProfile, GraphRecords
from knotwork.plans.settings import OUTPUTS, BuildSettings
from knotwork.scratch import new_folder, store
from knotwork.session import run_concurrently, create_literal_table
from knotwork.sinks.folders import read_records
from knotwork.sinks.topics import NO_BROKERS, KafkaTopics
from knotwork.sources.tables import DUMPS, read_lines, read_table
from knotwork.sources.text import SINGLE_LINE_EXPR, write_dump

# Compressed files are not splittable, so write an unpacked dump as many files to allow parallel reads.
LINES_PER_FILE = 50_000


def unpack_dumps(
    spark: SparkSession,
    data_dir: str,
    outputs: Sequence[str] = OUTPUTS,
    folder: str | None = None,
    tables: tuple[str, str] = DUMPS,
    **options,
) -> BuildSettings:
    """Unpack the archived dumps required by `outputs` to text files and return settings that point to them.

    Output paths are under `folder`, or a new scratch directory by default. `tables` names the archived page and
    entity tables, and `options` sets additional `BuildSettings` fields.
    """
    root, (page_table, entity_table) = new_folder(spark, "build"), tables
    # Line order only matters for pages, where it decides which page a duplicate title resolves to.
    entity_lines = read_lines(spark, data_dir, entity_table).selectExpr(
        SINGLE_LINE_EXPR
    )
    writer = entity_lines.write.options(
        compression="lz4", maxRecordsPerFile=LINES_PER_FILE
    )
    write_tasks = {"entity_dump": lambda: writer.text(f"{root}/entity_dump")}
    if "items" in outputs:
        write_tasks["page_dump"] = lambda: write_dump(
            read_table(spark, data_dir, page_table), f"{root}/page_dump"
        )
    run_concurrently(spark, *write_tasks.values())
    paths = {name: f"{root}/{name}" for name in write_tasks} | {
        name: f"{folder or root}/{name}" for name in outputs
    }
    return BuildSettings(**paths | options)


def read_output_records(
    spark: SparkSession, settings: BuildSettings, outputs: Sequence[str] = OUTPUTS
) -> dict[str, DataFrame]:
    """Read each output directory into a DataFrame with one `record` per line."""
    return {name: read_records(spark, settings.folder(name)) for name in outputs}


def _export(
    spark: SparkSession,
    data_dir: str,
    outputs: Sequence[str],
    folder: str | None,
    options: dict,
) -> dict[str, DataFrame]:
    settings = unpack_dumps(spark, data_dir, outputs, folder, **options)
    build(spark, settings, outputs)
    return read_output_records(spark, settings, outputs)


def knowledge_graph_build(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Run the full build and return one row per record across its three outputs."""
    records = _export(spark, data_dir, OUTPUTS, folder, options)
    return extract_record_fields(
        records,
        "output",
        "id",
        "dest",
        "property",
        "label_en",
        "wid",
        "title",
        "weight",
        "record",
    )


def property_export(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Export the properties, keeping only the requested languages."""
    records = _export(spark, data_dir, ["properties"], folder, options)
    return extract_record_fields(
        records,
        "id",
        "label_en",
        "label_zh",
        "description_en",
        "label_keys",
        "top_keys",
        "record",
    )


def relationship_export(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Export every item-to-item relationship in the claims, including duplicates."""
    records = _export(spark, data_dir, ["relationships"], folder, options)
    return extract_record_fields(records, "id", "dest", "property").withColumnRenamed(
        "id", "src"
    )


def item_export(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Export each item with the ID, title and weight of every page that matches its English title."""
    records = _export(spark, data_dir, ["items"], folder, options)
    return extract_record_fields(
        records,
        "wid",
        "title",
        "weight",
        "id",
        "label_en",
        "label_zh",
        "top_keys",
        "record",
    )


def knowledge_graph_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Run a build without items, then resume it. Return each output's statistics and the run that completed it."""
    settings = unpack_dumps(spark, data_dir, OUTPUTS, folder, **options)
    build(spark, settings, outputs=("properties", "relationships"))
    run_by_output = build(spark, settings, resume=True)
    output_stats = (
        extract_record_fields(
            read_output_records(spark, settings), "output", "id", "weight"
        )
        .groupBy("output")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT id) AS n_ids"),
            F.expr("sum(weight) AS weight"),
        )
    )
    return (
        create_literal_table(
            spark, list(run_by_output.items()), "output string, finished_in_run int"
        )
        .join(output_stats, "output", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (weight)", "if(output = 'items', weight, NULL) AS weight_sum"
        )
    )


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    topics: KafkaTopics = NO_BROKERS,
    languages: Languages = DEFAULT_LANGUAGES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Publish the three outputs to Kafka in order, without writing output files. Return one row per message."""
    profile = BuildProfile(languages, tolerance)
    dumps = read_lines(spark, data_dir, "page_dump"), read_lines(
        spark, data_dir, "entity_dump"
    )
    graph = GraphRecords(*dumps, [profile])
    messages = {}
    for output in OUTPUTS:
        records = graph.of(output, profile)
        if topics.brokers:
            records = store(records)
            topics.publish(output, records)
        messages[output] = topics.messages(output, records).withColumnRenamed(
            "value", "record"
        )
    fields = extract_record_fields(
        messages, "topic", "key", "record", "id", "dest", "property"
    )
    return fields.toDF(
        "topic", "message_key", "message_value", "subject", "dest", "property"
    )
