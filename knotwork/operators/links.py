"""The page graph: links resolved by title into edges between page IDs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.keyed import lookup
from knotwork.operators.pages import DEFAULT_WID, parse_pages, build_title_lookup
from knotwork.scratch import store
from knotwork.sources.tables import read_lines


class PageGraph:
    """Graph tables derived from a materialised DataFrame of pages.

    `pages` requires `wid`, `title`, `targets` and a `line_no` of any sortable type, which breaks ties between
    duplicate titles. It is read several times, so it should be materialised to avoid repeated parsing.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages

    @classmethod
    def parse(cls, lines: DataFrame, *extra_fields: Column) -> PageGraph:
        """Parse dump lines once and materialise the pages, dropping their text and including any `extra_fields`."""
        return cls(
            store(
                parse_pages(lines).select(
                    "line_no", "wid", "title", "targets", *extra_fields
                )
            )
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *extra_fields: Column
    ) -> PageGraph:
        """Build the graph from the archived page dump."""
        return cls.parse(read_lines(spark, data_dir, "page_dump"), *extra_fields)

    @cached_property
    def titles(self) -> DataFrame:
        """Lookup table from `title` to `wid`."""
        return build_title_lookup(self.pages).drop("n_pages")

    @cached_property
    def links(self) -> DataFrame:
        """One row per link, with the source page's `line_no` and ID (`src`) and the `target` title."""
        return self.pages.selectExpr(
            "line_no", "wid AS src", "explode(targets) AS target"
        )

    @cached_property
    def link_counts(self) -> DataFrame:
        """Inbound link count (`n_links`) per target `title`, including titles with no matching page."""
        return self.links.groupBy(F.expr("target AS title")).agg(
            F.expr("count(*) AS n_links")
        )

    @cached_property
    def edges(self) -> DataFrame:
        """One (`src`, `dst`) edge per link, including duplicates. Unmatched titles resolve to vertex 0."""
        return resolve_links(self.links, self.titles)

    @cached_property
    def counted_edges(self) -> DataFrame:
        """Link count (`n_links`) per distinct (`src`, `dst`) pair."""
        return self.edges.groupBy("src", "dst").agg(F.expr("count(*) AS n_links"))

    @cached_property
    def _numbered_edges(self) -> DataFrame:
        return self.edges.filter(f"src != {DEFAULT_WID} AND dst != {DEFAULT_WID}")

    @cached_property
    def page_edges(self) -> DataFrame:
        """Distinct (`src`, `dst`) edges, excluding those to or from vertex 0. Self-loops are kept."""
        return self._numbered_edges.distinct()

    @cached_property
    def simple_edges(self) -> DataFrame:
        """`page_edges` without self-loops."""
        return self.page_edges.filter("src != dst")

    @cached_property
    def neighbour_pairs(self) -> DataFrame:
        """Undirected `simple_edges`: one row per pair, with the lower wid as `src`."""
        return to_undirected_edges(self._numbered_edges.filter("src != dst"))

    @cached_property
    def numbered_pages(self) -> DataFrame:
        """Distinct `wid` values, excluding 0."""
        return self.pages.select("wid").filter(f"wid != {DEFAULT_WID}").distinct()


def resolve_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Return (`src`, `dst`) edges by looking up the `wid` of each `target` in `titles`, defaulting to 0."""
    resolved = lookup(links, titles.withColumnRenamed("title", "target"), "target")
    return resolved.selectExpr("src", f"coalesce(wid, {DEFAULT_WID}) AS dst")


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, with the lower endpoint as `src`."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def to_bidirectional_edges(edges: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Emit every edge in both directions, flagging the reverse edge with `reversed`."""
    forward = "struct(src, dst, false AS reversed)"
    backward = "struct(dst AS src, src AS dst, true AS reversed)"
    return edges.selectExpr(
        f"inline(array({forward}, {backward}))", *passthrough_columns
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's in-degree, out-degree, distinct neighbour count in each direction, and role."""
    degrees = (
        to_bidirectional_edges(edges, "n_links")
        .groupBy(F.col("src").alias("wid"))
        .agg(
            F.expr("sum(if(reversed, 0, n_links)) AS out_degree"),
            F.expr("sum(if(reversed, n_links, 0)) AS in_degree"),
            F.expr("count_if(NOT reversed) AS n_targets"),
            F.expr("count_if(reversed) AS n_sources"),
        )
    )
    role_expr = "CASE WHEN out_degree = 0 THEN 'dead_end' WHEN in_degree = 0 THEN 'orphan' ELSE 'inner' END"
    return degrees.withColumn("role", F.expr(role_expr))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the page graph with their link counts."""
    return PageGraph.read(spark, data_dir).counted_edges


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the page graph with their degrees, flagging orphans and dead ends."""
    return compute_degrees(link_edges(spark, data_dir))
