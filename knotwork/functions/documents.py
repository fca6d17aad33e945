"""Typed access to schemaless JSON lines.

`with_document` parses a line once into a VARIANT column, and the other functions read from that column.
Keys are case-sensitive, duplicate keys resolve to the last value, and JSON nulls and type mismatches are read
as SQL null. Numbers and booleans can also be read as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.literals import (
    MAX_NUMBER,
    bind_once,
    is_too_deep,
    may_be_rounded,
    canonicalise_literals,
    insert_placeholders,
    restore_literals,
)

DOCUMENT = "document"


def optimiser_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that the optimiser cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def _parse_with_hash(json_text: Column | str, text: str, *flags: str) -> Column:
    """Parse `json_text` into a VARIANT array of its value, the hash of the column `text`, and any `flags`."""
    suffix = "".join(f",{flag}" for flag in flags)
    return F.try_parse_json(
        F.concat(
            F.lit("["), json_text, F.lit(","), F.xxhash64(text), F.lit(f"{suffix}]")
        )
    )


def with_document(df: DataFrame, text: str) -> DataFrame:
    """Parse the column `text` and add `is_json`, which is true if it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. The text is therefore parsed as the first
    element of an array, and is valid only if the second element equals its hash. Long text that fails to parse
    is retried with placeholders for its oversized literals, and a third element flags this fallback.
    """
    fallback = F.when(
        F.octet_length(text) > MAX_NUMBER,
        _parse_with_hash(insert_placeholders(text), text, "true"),
    )
    parsed = df.select(
        "*",
        optimiser_barrier(F.coalesce(_parse_with_hash(text, text), fallback)).alias(
            DOCUMENT
        ),
    )
    return parsed.withColumn(
        "is_json",
        F.try_variant_get(DOCUMENT, "$[1]", "bigint").eqNullSafe(F.xxhash64(text)),
    )


def parse_failure_reason(text: str) -> Column:
    """Return the reason the column `text` failed to parse: "too_deep" or "invalid_json"."""
    return F.when(is_too_deep(text), "too_deep").otherwise("invalid_json")


def _is_inexact(text: str) -> Column:
    return F.try_variant_get(DOCUMENT, "$[2]", "boolean").isNotNull() | may_be_rounded(
        text
    )


def serialise_lossless(text: str, serialiser: Callable[[Column], Column]) -> Column:
    """Serialise the document parsed from the column `text` with `serialiser`, preserving exact literal values."""
    lossless_json = restore_literals(
        bind_once(
            _parse_with_hash(insert_placeholders(text, for_rounded=True), text),
            serialiser,
        ),
        text,
    )
    return F.when(_is_inexact(text), lossless_json).otherwise(
        serialiser(F.col(DOCUMENT))
    )


def canonical_digest(text: str, *ignored: str) -> Column:
    """Hash the canonical form of the JSON object in the column `text`, excluding the `ignored` keys.

    Key order, whitespace, escapes and number formatting do not affect the hash; array order, nulls and exact
    numeric values do.
    """
    document = F.when(
        _is_inexact(text), _parse_with_hash(canonicalise_literals(text), text)
    ).otherwise(F.col(DOCUMENT))
    fields = F.map_filter(
        value_at("", "map<string,variant>", document),
        lambda key, _: ~key.isin(list(ignored)),
    )
    return F.sha2(F.to_json(fields), 256)


def _variant_path(path: str) -> str:
    return f"$[0].{path}" if path else "$[0]"


def value_at(
    path: str, data_type: str = "variant", document: Column | str = DOCUMENT
) -> Column:
    """Extract the value at a dotted path ("" for the root). Parts that cannot be cast to `data_type` become null."""
    return F.try_variant_get(document, _variant_path(path), data_type)


def variant_as_text(value: Column | str, json_path: str = "$") -> Column:
    """Extract a string, number or boolean from a VARIANT as text."""
    # Only strings can be cast to binary, so they need no separate type check.
    string_value = F.try_variant_get(value, json_path, "binary").cast("string")
    is_scalar = F.try_variant_get(value, json_path, "double").isNotNull()
    return F.coalesce(
        string_value, F.when(is_scalar, F.try_variant_get(value, json_path, "string"))
    )


def text_at(path: str) -> Column:
    """Extract the string, number or boolean at a dotted path as text."""
    return variant_as_text(DOCUMENT, _variant_path(path))


def number_at(path: str) -> Column:
    """Extract the number at a dotted path. Numeric strings return null."""
    return F.when(json_kind(value_at(path)) == "number", value_at(path, "double"))


def integer_at(path: str) -> Column:
    """Extract the 64-bit integer at a dotted path, or null if it is quoted or has a fraction or exponent."""
    return F.when(
        F.schema_of_variant(value_at(path)) == "BIGINT", value_at(path, "bigint")
    )


def is_object_at(path: str) -> Column:
    return value_at(path, "struct<>").isNotNull()


def is_present(value: Column) -> Column:
    """Check whether a VARIANT is neither missing nor a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def keys_at(path: str) -> Column:
    """Return all keys of the object at a dotted path regardless of value, or an empty array if there is no object."""
    return F.coalesce(F.map_keys(value_at(path, "map<string,struct<>>")), F.array())


def struct_type_for_keys(keys: Iterable[str], value_type: str = "variant") -> str:
    """Build the DDL string for a struct type that selects exactly these keys from an object."""
    fields = ",".join(f"`{key.replace('`', '``')}`:{value_type}" for key in keys)
    return f"struct<{fields}>"


def json_kind(value: Column) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, number, string, array or object."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(F.try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<struct<>>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "VOID", "null")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def json_object(*fields: Column | str) -> Column:
    """Serialise `fields` as a JSON object with one key per field, omitting fields that are SQL null."""
    options = {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    }
    return F.to_json(F.struct(*fields), options)


def object_members(json_text: Column) -> Column:
    """Return the text between the braces of a compact JSON object, or null if the object is empty.

    Assembling records from these fragments avoids parsing and serialising large records again.
    """

    def strip_braces(text: Column) -> Column:
        size = F.octet_length(text) - 2
        return F.when(
            size > 0, F.substring(text.cast("binary"), F.lit(2), size).cast("string")
        )

    return bind_once(json_text, strip_braces)


def object_from_members(*members: Column | str) -> Column:
    """Concatenate `members` into a JSON object string, skipping nulls. Keys must be unique across members."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def is_blank(text: str) -> Column:
    """Check whether the column `text` is empty or contains only whitespace."""
    return F.col(text).rlike(r"\A\s*\z")
