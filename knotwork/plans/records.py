"""Build JSON records for properties, relationships and weighted items."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    json_object,
    keys_at,
    object_members,
    object_from_members,
)
from knotwork.graph.pagerank import DEFAULT_TOLERANCE, pagerank_by_tolerance
from knotwork.operators.claims import facts, relationships
from knotwork.operators.entities import has_link, parse_entity_lines, title_key
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import (
    DEFAULT_LANGUAGES,
    Languages,
    other_fields,
    trimmed_sections,
)
from knotwork.operators.links import PageGraph
from knotwork.operators.pages import parse_page_lines
from knotwork.operators.weights import attach_weights
from knotwork.plans.settings import OUTPUTS
from knotwork.scratch import store
from knotwork.session import get_shuffle_partitions, run_concurrently
from knotwork.sinks.folders import to_json_records

PAGE_FIELDS = ("wid", "title", "weight")

# Predicates selecting the entities whose fields can appear in each output.
_OUTPUT_FILTERS = {
    "properties": "route = 'property'",
    "items": "route = 'item' AND has_link",
}


@dataclass(frozen=True)
class BuildProfile:
    """The languages and PageRank tolerance used to build the records."""

    languages: Languages = DEFAULT_LANGUAGES
    tolerance: float = DEFAULT_TOLERANCE


class GraphRecords:
    """Output records for one or more profiles, built from the page and entity dumps.

    Work is shared across profiles: each dump is parsed once and materialised with only the columns that `outputs`
    need, and link resolution and the title join also run once. PageRank runs concurrently with entity parsing.
    `page_lines` is only required for items.
    """

    def __init__(
        self,
        page_lines: DataFrame | None,
        entity_lines: DataFrame,
        profiles: Sequence[BuildProfile],
        outputs: Sequence[str] = OUTPUTS,
    ):
        tolerances = (
            {profile.tolerance for profile in profiles} if "items" in outputs else set()
        )
        language_sets = sorted({profile.languages for profile in profiles})
        self._sections = {
            languages: f"sections_{index}"
            for index, languages in enumerate(language_sets)
        }
        self._weights = {
            tolerance: f"weight_{index}"
            for index, tolerance in enumerate(sorted(tolerances))
        }
        self._n_english = sum("en" in profile.languages for profile in profiles)
        (self._pages, self._weighted_pages), self._entities = run_concurrently(
            entity_lines.sparkSession,
            lambda: (
                (None, None) if page_lines is None else self._weigh_pages(page_lines)
            ),
            lambda: self._parse_entities(entity_lines, outputs),
        )

    def _weigh_pages(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the parsed lines, and each page's `wid` and `title` with one weight column per tolerance."""
        columns = ["line_no", "wid", "title", "targets", _rejected_line("pages", lines)]
        parsed = store(parse_page_lines(lines).select(*columns))
        graph = PageGraph(parsed.filter("rejected IS NULL"))
        weights_by_tolerance = (
            pagerank_by_tolerance(graph.edges, self._weights) if self._weights else {}
        )
        pages = graph.pages.select("wid", "title")
        for tolerance, weights in weights_by_tolerance.items():
            weighted_pages = attach_weights(
                pages, weights.selectExpr("id AS wid", "weight")
            )
            pages = weighted_pages.drop("in_graph").withColumnRenamed(
                "weight", self._weights[tolerance]
            )
        return parsed, pages

    def _parse_entities(self, lines: DataFrame, outputs: Sequence[str]) -> DataFrame:
        columns = ["id", "route", _rejected_line("entities", lines)]
        if "relationships" in outputs:
            columns.append(facts())
        if "items" in outputs:
            own_fields = F.array_intersect(keys_at(""), F.lit(list(PAGE_FIELDS))).alias(
                "own_fields"
            )
            columns += ["line_no", "has_link", title_key(), own_fields]
        # JSON serialisation is the most expensive step, so skip it for entities that appear in no output.
        if filters := [
            _OUTPUT_FILTERS[output] for output in outputs if output in _OUTPUT_FILTERS
        ]:
            json_exprs = {
                name: trimmed_sections(languages)
                for languages, name in self._sections.items()
            }
            json_exprs["others"] = other_fields()
            columns += [
                F.when(F.expr(" OR ".join(filters)), expr).alias(name)
                for name, expr in json_exprs.items()
            ]
        return store(parse_entity_lines(lines).select("*", has_link()).select(*columns))

    def rejected_lines(self) -> DataFrame:
        """Return `dump`, `line_no`, `problem` and the raw `line` for every rejected input line."""
        rejected = self._entities.select("rejected")
        if self._pages is not None:
            rejected = rejected.union(self._pages.select("rejected"))
        return rejected.filter("rejected IS NOT NULL").select("rejected.*")

    def of(self, output: str, profile: BuildProfile) -> DataFrame:
        """Return a profile's "properties", "relationships" or "items" as a DataFrame with a `record` column."""
        entities = self._entities.withColumnRenamed(
            self._sections[profile.languages], "sections"
        )
        if output == "relationships":
            return to_json_records(relationships(entities))
        if output == "properties":
            return entities.filter("route = 'property'").select(
                object_from_members("sections", "others").alias("record")
            )
        # Language filtering applies before the join, so a profile without English has no English sitelinks.
        matched = (
            self._english_matches
            if "en" in profile.languages
            else self._matches(F.lit(False))
        )
        renames = {
            self._sections[profile.languages]: "sections",
            self._weights[profile.tolerance]: "weight",
        }
        return item_records(matched.withColumnsRenamed(renames))

    def _matches(self, is_linked: Column) -> DataFrame:
        items = self._entities.filter("route = 'item'").withColumn(
            "has_link", is_linked
        )
        return join_items_to_pages(
            items, self._weighted_pages, [*self._sections.values(), "others"]
        )

    @cached_property
    def _english_matches(self) -> DataFrame:
        matched = self._matches(F.col("has_link"))
        return store(matched) if self._n_english > 1 else matched


def _rejected_line(dump: str, lines: DataFrame) -> Column:
    rejection_struct = (
        f"struct('{dump}' AS dump, rejection AS problem, {', '.join(lines.columns)})"
    )
    return F.expr(f"if(rejection IS NULL, NULL, {rejection_struct}) AS rejected")


def join_items_to_pages(
    items: DataFrame, pages: DataFrame, json_columns: Sequence[str]
) -> DataFrame:
    """Join items to pages on title, returning the page's columns and the item's `json_columns` and `own_fields`.

    Items without an English sitelink get the join key "" and contribute no fields. They are a large share of all
    items, so that key is salted to avoid skew, and any page titled "" is replicated for each salt value.
    """
    n_salts = get_shuffle_partitions(items.sparkSession)
    salted_items = items.selectExpr(
        "if(has_link, title_key, '') AS title",
        f"if(has_link AND title_key != '', 0, pmod(hash(line_no), {n_salts})) AS salt",
        *(f"if(has_link, {column}, NULL) AS {column}" for column in json_columns),
        "if(has_link, own_fields, array()) AS own_fields",
    )
    salted_pages = pages.selectExpr(
        "*", f"explode(sequence(0, if(title = '', {n_salts - 1}, 0))) AS salt"
    )
    return lookup(salted_items, salted_pages, ["title", "salt"], "inner")


def item_records(matched: DataFrame) -> DataFrame:
    """Build one JSON `record` per row of `join_items_to_pages`. Item fields take precedence over page fields."""
    page = json_object(
        *(
            F.when(~F.array_contains("own_fields", key), F.col(key)).alias(key)
            for key in PAGE_FIELDS
        )
    )
    return matched.select(
        object_from_members(object_members(page), "sections", "others").alias("record")
    )
