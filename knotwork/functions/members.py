"""Extract JSON object members verbatim from the raw text, which is far cheaper than serialising them again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.literals import bind_once

# Values nested deeper than this fall back to the serialiser.
MAX_REGEX_DEPTH = 16

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nested_json_pattern(depth: int) -> str:
    inner = f"|{_nested_json_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{_STRING}|[^"\[\]{{}}\r\n]++{inner})*+[\]}}]'


_MEMBER = rf'"[^"\\]*+"(?:{_STRING}|[^"\[\]{{}},\r\n]++|{_nested_json_pattern(MAX_REGEX_DEPTH)})*+'
# If the remaining text is neither a member nor the closing brace, it is consumed whole with an empty capture group.
_NEXT_MEMBER = rf"(?s)\G(?:[{{,] *+({_MEMBER})(?=[,}}])|(?!\}} *+\z).++)"


def extract_raw_members(
    text: str, excluded_keys: tuple[str, ...], fallback: Column
) -> Column:
    """Extract the members of the valid JSON object in the column `text`, except `excluded_keys`; null if none remain.

    `fallback` must produce the same members. It is used if the text contains a line break, is nested too deeply,
    or has a duplicate or escaped top-level key.
    """

    def extract_key(member: Column) -> Column:
        return F.substring_index(member, '"', 2)

    def join_members(members: Column) -> Column:
        n_keys = F.size(F.array_distinct(F.transform(members, extract_key)))
        is_extractable = ~F.array_contains(members, "") & (n_keys == F.size(members))
        included = F.filter(
            members,
            lambda member: ~extract_key(member).isin(
                [f'"{name}' for name in excluded_keys]
            ),
        )
        return F.when(
            is_extractable, F.when(F.size(included) > 0, F.array_join(included, ","))
        ).otherwise(fallback)

    return bind_once(F.regexp_extract_all(text, F.lit(_NEXT_MEMBER), 1), join_members)
