"""JSON accessors for the DuckDB queries in the `sql` modules, which tests use as reference implementations of jobs."""

from __future__ import annotations


def value(document: str, path: str) -> str:
    """Build SQL that extracts the JSON at a dotted path.

    Duplicate keys resolve to the last value, whereas DuckDB's native JSON paths would return the first.
    """
    for key in path.split("."):
        last_value = f"json_extract(parent, '$.*')[-list_position(list_reverse(json_keys(parent)), '{key}')]"
        document = f"[{last_value} FOR parent IN [{document}]][1]"
    return document


def text(document: str, path: str) -> str:
    """Build SQL that extracts the string, number or boolean at a dotted path as text."""
    return f"[leaf ->> '$' FOR leaf IN [{value(document, path)}] IF json_type(leaf) NOT IN ('OBJECT', 'ARRAY')][1]"
