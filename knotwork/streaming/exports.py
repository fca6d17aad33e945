"""Streaming exports that append routed dump records and item edits with page weights to the build's outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.functions.documents import (
    json_object,
    object_members,
    object_from_members,
    text_at,
    value_at,
    with_document,
)
from knotwork.incremental.table import KeyedTable
from knotwork.operators.claims import facts, relationships
from knotwork.operators.entities import (
    label,
    parse_entities,
    parse_entity_lines,
    title_key,
)
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import (
    DEFAULT_LANGUAGES,
    Languages,
    other_fields_verbatim,
    trimmed_record,
    trimmed_sections,
)
from knotwork.operators.links import PageGraph
from knotwork.operators.weights import compute_title_weights
from knotwork.plans.manifest import PUBLISHED
from knotwork.plans.outputs import extract_record_fields
from knotwork.plans.records import PAGE_FIELDS
from knotwork.scratch import new_folder
from knotwork.session import run_concurrently
from knotwork.sinks.folders import append_records, to_json_records, read_records
from knotwork.sinks.topics import NO_BROKERS, KafkaTopics
from knotwork.streaming.job import StreamJob

EDIT_FIELDS = ("rev_id", "entity_id", "edited_at")


class StreamExport(StreamJob):
    """A streaming job that appends JSON lines to `folder`/<output> and publishes them to Kafka."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        languages: Languages = DEFAULT_LANGUAGES,
        topics: KafkaTopics = NO_BROKERS,
    ):
        super().__init__(spark, folder)
        self.languages = languages
        self.topics = topics

    def emit(self, output: str, records: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, and publish it unless a previous attempt marked it as published."""
        path = append_records(records, f"{self.folder}/{output}", batch_id)
        files = HadoopFiles(self.spark)
        if self.topics.brokers and not files.exists(f"{path}/{PUBLISHED}"):
            self.topics.publish(output, read_records(self.spark, path))
            files.write_text(f"{path}/{PUBLISHED}", "")

    def written(self, output: str) -> DataFrame:
        return read_records(self.spark, f"{self.folder}/{output}")


class DumpRouter(StreamExport):
    """Route entity dump lines to the "properties" and "relationships" outputs, and rejected lines to "rejected"."""

    inputs = ("entity_dump",)

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_entity_lines(lines).select(
            "id",
            facts(),
            F.when(F.col("route") == "property", trimmed_record(self.languages)).alias(
                "record"
            ),
            F.expr(
                "if(rejection IS NULL, NULL, struct(file, rejection AS problem, line)) AS rejected"
            ),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        properties = df.filter("record IS NOT NULL")
        rejected = to_json_records(
            df.filter("rejected IS NOT NULL").select("rejected.*")
        )
        run_concurrently(
            self.spark,
            partial(self.emit, "properties", properties, batch_id),
            partial(
                self.emit, "relationships", to_json_records(relationships(df)), batch_id
            ),
            partial(append_records, rejected, f"{self.folder}/rejected", batch_id),
        )

    def result(self) -> DataFrame:
        records = {
            output: self.written(output) for output in ("properties", "relationships")
        }
        return extract_record_fields(
            records, "output", "id", "dest", "property", "label_en", "record"
        )


class WeightedItemEditExport(StreamExport):
    """Deduplicate item edits, join them to `titles` on the English title and write them to the "items" output.

    Each record is the trimmed item plus the page and edit fields, which overwrite any item fields with
    the same keys.
    """

    def __init__(self, spark: SparkSession, folder: str, titles: KeyedTable, **options):
        super().__init__(spark, folder, **options)
        self.titles = titles

    def transform(self, edits: DataFrame) -> DataFrame:
        entities = parse_entities(edits.filter("op != 'delete'")).withColumn(
            "title", title_key()
        )
        other_fields = other_fields_verbatim(*EDIT_FIELDS, *PAGE_FIELDS)
        json_fragments = {
            "sections": trimmed_sections(self.languages),
            "others": other_fields,
        }
        items_with_title = entities.filter(
            "route = 'item' AND title != ''"
        ).withColumns(json_fragments)
        return items_with_title.select(*EDIT_FIELDS, "title", *json_fragments)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        record = object_from_members(
            object_members(json_object(*EDIT_FIELDS, *PAGE_FIELDS)),
            "sections",
            "others",
        )
        edits = self.new_revisions(df, batch_id)
        titles = self.titles.read(matching=edits.select("title"))
        self.emit(
            "items",
            lookup(edits, titles, "title", "inner").select(record.alias("record")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_document(self.written("items"), "record").select(
            value_at("rev_id", "bigint").alias("rev_id"),
            text_at("entity_id").alias("entity_id"),
            value_at("edited_at", "timestamp").alias("edited_at"),
            text_at("title").alias("title"),
            value_at("wid", "bigint").alias("wid"),
            value_at("weight", "double").alias("weight"),
            *map(label, self.languages),
        )


def build_title_lookup(pages: PageGraph) -> KeyedTable:
    """Write the title weights to an intermediate table keyed by title, for per-batch lookups."""
    spark = pages.pages.sparkSession
    table = KeyedTable(spark, new_folder(spark, "titles"), ["title"])
    table.replace(0, compute_title_weights(pages))
    return table


def stream_dump_routing(
    spark: SparkSession,
    data_dir: str,
    topics: KafkaTopics = NO_BROKERS,
    folder: str | None = None,
    languages: Languages = DEFAULT_LANGUAGES,
) -> DataFrame:
    """Route incoming entity dump files to properties and relationships. Return one row per written record."""
    return DumpRouter(
        spark, folder or new_folder(spark, "routing"), languages, topics
    ).replay(data_dir)


def stream_weighted_items(
    spark: SparkSession,
    data_dir: str,
    topics: KafkaTopics = NO_BROKERS,
    folder: str | None = None,
    languages: Languages = DEFAULT_LANGUAGES,
) -> DataFrame:
    """Export deduplicated, trimmed item edits with page weights from the dump. Return one row per written record."""
    folder = folder or new_folder(spark, "item-edits")
    titles = build_title_lookup(PageGraph.read(spark, data_dir))
    return WeightedItemEditExport(
        spark, folder, titles, languages=languages, topics=topics
    ).replay(data_dir)
