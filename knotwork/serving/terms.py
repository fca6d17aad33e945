"""Entity term tables, the name index and display names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import text_at, variant_as_text, value_at
from knotwork.functions.names import search_name
from knotwork.operators.entities import label, read_entities
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import DEFAULT_LANGUAGES, Languages, get_site_key
from knotwork.operators.weights import read_weighted_items
from knotwork.scratch import new_folder
from knotwork.serving.rankings import weight_desc_sort_keys
from knotwork.sinks.folders import write_table

TERM_KINDS = ("label", "description", "alias", "sitelink")


def _page_title(language: str) -> Column:
    return text_at(f"sitelinks.{get_site_key(language)}.title")


def _texts(kind: str, language: str) -> Column:
    """Return the entity's terms of one kind as an array that may contain nulls."""
    if kind == "alias":
        aliases = value_at(f"aliases.{language}", "array<struct<value:variant>>")
        return F.coalesce(
            F.transform(aliases, lambda alias: variant_as_text(alias["value"])),
            F.array(),
        )
    return F.array(
        _page_title(language)
        if kind == "sitelink"
        else text_at(f"{kind}s.{language}.value")
    )


def term_lists(
    kinds: tuple[str, ...] = TERM_KINDS, languages: Languages = DEFAULT_LANGUAGES
) -> Column:
    """Build the `term_lists` column, with one (`kind`, `language`, `texts`) struct per kind and language."""
    term_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(language).alias("language"),
            _texts(kind, language).alias("texts"),
        )
        for kind in kinds
        for language in languages
    ]
    return F.array(*term_structs).alias("term_lists")


def flatten_terms(entities: DataFrame) -> DataFrame:
    """Explode `term_lists` into one row per non-null term, with `kind`, `language`, `term_no` and `term`."""
    return (
        entities.selectExpr("* EXCEPT (term_lists)", "inline_outer(term_lists)")
        .selectExpr("* EXCEPT (texts)", "posexplode(texts) AS (term_no, term)")
        .filter("term IS NOT NULL")
    )


def build_name_index(terms: DataFrame, weighted_items: DataFrame) -> DataFrame:
    """Return the item count, highest-weighted item and total weight for each language and search name."""
    names = (
        terms.select("id", "language", search_name("term").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    weighted_names = lookup(names, weighted_items.select("id", "weight"), "id").fillna(
        {"weight": 0.0}
    )
    return (
        weighted_names.groupBy("language", "name")
        .agg(
            F.expr("count(*) AS n_items"),
            F.min(F.struct(*weight_desc_sort_keys(), "weight")).alias("best"),
            F.expr("sum(weight) AS total_weight"),
        )
        .selectExpr(
            "language",
            "name",
            "n_items",
            "best.id AS best_id",
            "best.weight AS best_weight",
            "total_weight",
        )
    )


def _variant_label(language: str) -> Column:
    """Return the first non-empty label, in key order, among the language's variants (e.g. "zh-hans" for "zh")."""
    labels = value_at("labels", "map<string,struct<value:variant>>")
    variants = F.map_filter(labels, lambda key, _: key.startswith(f"{language}-"))
    entries = F.map_entries(
        F.transform_values(variants, lambda _, entry: variant_as_text(entry["value"]))
    )
    return F.array_min(F.filter(entries, lambda entry: entry["value"] != ""))["value"]


def _display_name(language: str, languages: Languages) -> Column:
    sources = [
        ("label", label(language)),
        ("variant", _variant_label(language)),
        ("sitelink", _page_title(language)),
    ]
    sources += [
        ("other_language", label(other)) for other in languages if other != language
    ]

    def build_name_struct(origin: str, text: Column) -> Column:
        return F.struct(
            F.lit(language).alias("language"),
            text.alias("label"),
            F.lit(origin).alias("origin"),
        )

    candidates = [
        F.when(text != "", build_name_struct(origin, text)) for origin, text in sources
    ]
    return F.coalesce(
        *candidates, build_name_struct("none", F.lit(None).cast("string"))
    )


def display_names(languages: Languages = DEFAULT_LANGUAGES) -> Column:
    """Build the `display_names` column, with a `label` and its `origin` for each `language`.

    The label is the first non-empty value in this fallback order: the language's own label, the label in a
    variant of the language, the entity's page title in the language, and the labels in the other languages.
    """
    return F.array(
        *(_display_name(language, languages) for language in languages)
    ).alias("display_names")


def entity_terms(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the labels, descriptions, aliases and page titles of items and properties, partitioned by language."""
    entities = (
        read_entities(spark, data_dir)
        .filter("route != 'dropped'")
        .select("line_no", "id", term_lists())
    )
    terms = flatten_terms(entities).select(
        "line_no", "kind", "language", "term_no", "id", "term"
    )
    return write_table(
        terms, folder or new_folder(spark, "terms"), split_by=["language"]
    )


def name_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write an index from each label or alias to its highest-weighted item, partitioned by language."""
    weighted_items, items = read_weighted_items(
        spark, data_dir, term_lists(kinds=("label", "alias"))
    )
    index = build_name_index(
        flatten_terms(items.latest_items("term_lists")), weighted_items
    )
    return write_table(
        index, folder or new_folder(spark, "names"), split_by=["language"]
    )


def label_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display name per item and target language, with fallbacks where trimming would leave no label."""
    items = ItemGraph.read(spark, data_dir, display_names())
    return items.latest_items("display_names").selectExpr("id", "inline(display_names)")
