"""Helpers for comparing a DataFrame with expected rows, ignoring row order and floating-point rounding."""

from __future__ import annotations

import json
import math


def collect_rows(df):
    """Collect rows as tuples in column order, with timezone-aware timestamps."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(value):
    if isinstance(value, dict):
        return [(key, _sort_key(value[key])) for key in sorted(value)]
    if isinstance(value, (list, tuple)):
        return [_sort_key(element) for element in value]
    if hasattr(value, "timestamp"):
        return value.timestamp()
    if isinstance(value, float):
        return int(value) if value.is_integer() else round(value, 4)
    return value


def _values_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if {type(left), type(right)} in ({float}, {int, float}):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows(df, expected, json_column=None):
    """Assert that `df` has the expected rows in any order. `json_column` is parsed as JSON before comparison."""
    actual = collect_rows(df)
    if json_column:
        json_index = df.columns.index(json_column)
        actual = [
            (*row[:json_index], json.loads(row[json_index]), *row[json_index + 1 :])
            for row in actual
        ]
    actual, expected = (
        sorted(rows, key=lambda row: repr(_sort_key(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{len(actual)} rows for {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def read_part_lines(folder):
    """Read the lines of all part files under a local directory, recursively and in path order."""
    return [
        line
        for file in sorted(folder.rglob("part-*"))
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_part_records(folder):
    return [json.loads(line) for line in read_part_lines(folder)]
