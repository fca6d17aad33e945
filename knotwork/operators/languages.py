"""Filter entity content to the selected languages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    keys_at,
    object_members,
    object_from_members,
    struct_type_for_keys,
    serialise_lossless,
    value_at,
)
from knotwork.functions.members import extract_raw_members
from knotwork.functions.names import join_sorted
from knotwork.operators.entities import read_entities

Languages = tuple[str, ...]

DEFAULT_LANGUAGES = ("en", "zh")

# Entity sections keyed by language code or by language-specific site key.
SECTIONS = ("labels", "descriptions", "aliases", "sitelinks")


def parse_languages(languages: str | Iterable[str]) -> Languages:
    """Return sorted, distinct, non-empty codes from an iterable or comma-separated string, preserving whitespace and case."""
    codes = languages.split(",") if isinstance(languages, str) else languages
    return tuple(sorted(set(codes) - {""}))


def get_site_key(language: str) -> str:
    return f"{language}wiki"


def get_section_keys(section: str, languages: Languages) -> list[str]:
    return [
        get_site_key(language) if section == "sitelinks" else language
        for language in languages
    ]


def trimmed_sections(languages: Languages) -> Column:
    """Serialise the entity's `SECTIONS` as JSON members, filtered to `languages`. A missing section becomes {}."""

    def serialise_section(section: str, document: Column) -> Column:
        filtered = value_at(
            section,
            struct_type_for_keys(get_section_keys(section, languages)),
            document,
        )
        return F.concat(
            F.lit(f'"{section}":'),
            F.coalesce(F.to_json(filtered, {"ignoreNullFields": "true"}), F.lit("{}")),
        )

    return serialise_lossless(
        "element",
        lambda document: F.concat_ws(
            ",", *(serialise_section(s, document) for s in SECTIONS)
        ),
    )


def other_fields(*excluded_keys: str) -> Column:
    """Serialise all fields except `SECTIONS` and `excluded_keys` as JSON members, or return null if none remain."""

    def serialise_fields(document: Column) -> Column:
        fields = value_at("", "map<string,variant>", document)
        return object_members(
            F.to_json(
                F.map_filter(
                    fields, lambda key, _: ~key.isin(*SECTIONS, *excluded_keys)
                )
            )
        )

    return serialise_lossless("element", serialise_fields)


def other_fields_verbatim(*excluded_keys: str) -> Column:
    """Return the values of `other_fields` in their source key order and formatting, avoiding reserialisation."""
    return extract_raw_members(
        "element", (*SECTIONS, *excluded_keys), other_fields(*excluded_keys)
    )


def trimmed_record(languages: Languages = DEFAULT_LANGUAGES) -> Column:
    """Serialise the entity as a JSON `record`, with sections filtered to `languages` and other fields unchanged."""
    return object_from_members(trimmed_sections(languages), other_fields()).alias(
        "record"
    )


def describe_trimmed_entities(
    entities: DataFrame, languages: Languages = DEFAULT_LANGUAGES
) -> DataFrame:
    """Return each entity's trimmed `record` with its remaining top-level and per-section keys."""
    column_names = ("label_keys", "description_keys", "alias_keys", "sitelink_keys")
    section_key_columns = [
        join_sorted(
            F.array_intersect(
                keys_at(section), F.lit(get_section_keys(section, languages))
            )
        ).alias(name)
        for section, name in zip(SECTIONS, column_names, strict=True)
    ]
    top_keys = join_sorted(F.array_union(keys_at(""), F.lit(list(SECTIONS)))).alias(
        "top_keys"
    )
    return entities.select(
        "line_no", "id", top_keys, *section_key_columns, trimmed_record(languages)
    )


def entity_language_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter every entity's sections to English and Chinese, passing all other fields through."""
    return describe_trimmed_entities(read_entities(spark, data_dir))
