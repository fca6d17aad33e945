"""Literal claim values (dates, quantities, coordinates and text) that the relationship export omits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.documents import variant_as_text
from knotwork.operators.claims import flatten_statements
from knotwork.operators.entities import read_entities
from knotwork.scratch import new_folder
from knotwork.sinks.folders import write_table

VALUE_TYPES = ("string", "monolingualtext", "quantity", "time", "coordinate")

# Minimum precision at which a time value specifies a day rather than just a month or year.
DAY_PRECISION = 11


def _value_field(value_type: str, json_path: str) -> Column:
    return F.when(
        F.col("value_type") == value_type,
        variant_as_text("statement.mainsnak.datavalue.value", json_path),
    )


def extract_typed_values(entities: DataFrame) -> DataFrame:
    """Return one row per item statement whose value type is in `VALUE_TYPES`. Unparseable fields are null."""
    statements = flatten_statements(entities.filter("route = 'item'")).filter(
        F.col("value_type").isin(*VALUE_TYPES)
    )
    time = _value_field("time", "$.time")
    has_day_precision = (
        _value_field("time", "$.precision").try_cast("int") >= DAY_PRECISION
    )
    value_columns = {
        "text": F.coalesce(
            _value_field("string", "$"), _value_field("monolingualtext", "$.text")
        ),
        "language": _value_field("monolingualtext", "$.language"),
        "amount": _value_field("quantity", "$.amount").try_cast("double"),
        "unit": _value_field("quantity", "$.unit"),
        "year": F.regexp_extract(time, r"\A([+-]?\d+)-", 1).try_cast("bigint"),
        "month_and_day": F.when(
            has_day_precision, F.regexp_substr(time, F.lit(r"\d\d-\d\d(?=T)"))
        ),
        "latitude": _value_field("coordinate", "$.latitude").try_cast("double"),
        "longitude": _value_field("coordinate", "$.longitude").try_cast("double"),
    }
    return statements.withColumns(value_columns).drop("route", "statement")


def statement_values(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all items' literal values as typed columns, partitioned by value type, for date or location filtering."""
    values = extract_typed_values(read_entities(spark, data_dir))
    return write_table(
        values, folder or new_folder(spark, "values"), split_by=["value_type"]
    )
