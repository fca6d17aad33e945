"""The item graph: items and the relationships between them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.claims import INSTANCE_OF, related_by, relationships
from knotwork.operators.entities import parse_entities, title_key
from knotwork.operators.keyed import get_latest_per_key, lookup
from knotwork.operators.links import PageGraph
from knotwork.scratch import store
from knotwork.session import run_concurrently
from knotwork.sources.tables import read_lines


class ItemGraph:
    """Items and properties parsed once from dump lines and materialised with only the requested `fields`.

    Relationships require the `claims.facts()` field, and joins to pages require `entities.title_key()`.
    """

    def __init__(self, lines: DataFrame, *fields: Column):
        entities = parse_entities(lines).filter("route != 'dropped'")
        self.lines = store(entities.select("line_no", "id", "route", *fields))
        self.item_lines = self.lines.filter("route = 'item'")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *fields: Column) -> ItemGraph:
        """Build the graph from the archived entity dump."""
        return cls(read_lines(spark, data_dir, "entity_dump"), *fields)

    def _named(self, route: str) -> DataFrame:
        return self.lines.filter(f"route = '{route}' AND id IS NOT NULL")

    def _latest(self, route: str, columns: tuple[str, ...]) -> DataFrame:
        lines_with_id = self._named(route)
        if not columns:
            return lines_with_id.select("id").distinct()
        return get_latest_per_key(
            lines_with_id.select("id", "line_no", *columns), "id", "line_no"
        ).drop("line_no")

    def latest_lines(self, route: str) -> DataFrame:
        """Return the `id` and latest `line_no` of each "item" or "property", for looking up its large fields."""
        return self._named(route).groupBy("id").agg(F.max("line_no").alias("line_no"))

    def latest_items(self, *columns: str) -> DataFrame:
        """Return `id` and `columns` from the latest record of each item."""
        return self._latest("item", columns)

    def latest_properties(self, *columns: str) -> DataFrame:
        """Return `id` and `columns` from the latest record of each property."""
        return self._latest("property", columns)

    @cached_property
    def relationships(self) -> DataFrame:
        """Relationships (`src`, `dest`, `property`) from all item lines, including duplicates."""
        return relationships(self.item_lines)

    @cached_property
    def memberships(self) -> DataFrame:
        """Direct instance-of relationships as (`id`, `class_id`) pairs."""
        return related_by(self.relationships, INSTANCE_OF).toDF("id", "class_id")

    def with_pages(self, titles: DataFrame) -> DataFrame:
        """Inner join the latest items to `titles` on English title, returning `id` and the columns of `titles`."""
        titled_items = (
            self.latest_items("title_key")
            .filter("title_key != ''")
            .withColumnRenamed("title_key", "title")
        )
        return lookup(titled_items, titles, "title", "inner")


def read_graphs(
    spark: SparkSession, data_dir: str, *fields: Column
) -> tuple[PageGraph, ItemGraph]:
    """Build the page and item graphs concurrently from the archived dumps. Items keep their title key and `fields`."""
    page_graph, item_graph = run_concurrently(
        spark,
        lambda: PageGraph.read(spark, data_dir),
        lambda: ItemGraph.read(spark, data_dir, title_key(), *fields),
    )
    return page_graph, item_graph
