"""Normalise titles, labels and aliases for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _collapse_spaces(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def search_name(term: Column | str) -> Column:
    """Lowercase and trim a term and collapse repeated spaces. Accents are preserved."""
    return F.lower(_collapse_spaces(term))


def base_name(text: Column | str) -> Column:
    """Lowercase a title or label and strip its parenthesised qualifier: "Mill (river)" becomes "mill"."""
    return F.lower(F.trim(F.substring_index(text, " (", 1)))


def normalise_title(title: Column | str) -> Column:
    """Strip "#section" from a title, replace underscores with spaces, remove extra spaces, apply NFC and lowercase."""
    cleaned = _collapse_spaces(F.translate(F.substring_index(title, "#", 1), "_", " "))
    # Spark has no built-in for Unicode NFC normalisation, so call the ICU library that it bundles.
    return F.lower(
        F.reflect(
            F.lit("com.ibm.icu.text.Normalizer"),
            F.lit("compose"),
            cleaned,
            F.lit(False),
        )
    )


def join_sorted(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")
