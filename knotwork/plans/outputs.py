"""Parse a build's output records into typed columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.documents import (
    optimiser_barrier,
    integer_at,
    keys_at,
    number_at,
    text_at,
    canonical_digest,
    with_document,
)
from knotwork.functions.names import join_sorted

_ENTITY_FIELDS = {
    "id": partial(text_at, "id"),
    "label_en": partial(text_at, "labels.en.value"),
    "label_zh": partial(text_at, "labels.zh.value"),
    "description_en": partial(text_at, "descriptions.en.value"),
    "label_keys": lambda: join_sorted(keys_at("labels")),
    "top_keys": lambda: join_sorted(keys_at("")),
    "n_labels": lambda: F.size(keys_at("labels")),
    "n_sitelinks": lambda: F.size(keys_at("sitelinks")),
    "digest": partial(canonical_digest, "record"),
}
_PAGE_FIELDS = {
    "wid": partial(integer_at, "wid"),
    "title": partial(text_at, "title"),
    "weight": partial(number_at, "weight"),
    "digest": partial(canonical_digest, "record", "weight"),
}
_RELATIONSHIP_FIELDS = {
    "id": partial(F.col, "triple.src"),
    "dest": partial(F.col, "triple.dest"),
    "property": partial(F.col, "triple.property"),
}
_FIELDS = {
    "properties": _ENTITY_FIELDS,
    "relationships": _RELATIONSHIP_FIELDS,
    "items": _ENTITY_FIELDS | _PAGE_FIELDS,
}


def _parse_record_fields(
    output: str, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    if output == "relationships":
        triple = F.from_json("record", "src string, dest string, property string")
        parsed = records.withColumn("triple", optimiser_barrier(triple))
    else:
        parsed = with_document(records, "record")
    fields = {
        name: _FIELDS[output][name]() for name in columns if name in _FIELDS[output]
    }
    exprs = (
        {name: F.col(name) for name in records.columns}
        | fields
        | {"output": F.lit(output)}
    )
    return (parsed if fields else records).select(
        *(exprs.get(name, F.lit(None)).alias(name) for name in columns)
    )


def extract_record_fields(records: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Extract `columns` from each named output's DataFrame and union the results.

    Each column is `output`, an existing column, or a field parsed from `record`; it is null for outputs that lack
    it. For relationships, `id` is the source ID.
    """
    return reduce(
        DataFrame.union,
        (_parse_record_fields(output, df, columns) for output, df in records.items()),
    )
