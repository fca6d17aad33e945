"""Tests for JSON parser limits and rows with embedded line breaks. All inputs are synthetic."""

import json
from decimal import Decimal
from itertools import combinations

import pytest

from knotwork.audits.validation import dump_validation
from knotwork.functions.documents import canonical_digest, with_document
from knotwork.functions.literals import may_be_rounded
from knotwork.operators.entities import entity_records, parse_entities
from knotwork.operators.languages import (
    SECTIONS,
    entity_language_trim,
    other_fields,
    other_fields_verbatim,
)
from knotwork.operators.pages import page_records
from knotwork.plans import exports
from knotwork.session import create_literal_table
from knotwork.streaming.exports import stream_dump_routing
from tests.compare import assert_rows, collect_rows
from tests.samples import make_item, page, write_dataset

NUMBERS = [
    *"0.12345678901234567890123 12345678901234567890.5 1e400 -1.5E-400 2e23 1.00000000000000000001e2".split(),
    *(
        digits
        for length in (37, 38, 39, 43, 1200)
        for digits in ("7" * length, "-0." + "3" * length)
    ),
]


def parse_json_exact(text):
    return json.loads(text, parse_float=Decimal)


@pytest.mark.parametrize(
    ("job", "column", "n_records"),
    [
        (entity_language_trim, "record", 2),
        (exports.knowledge_graph_build, "record", 2),
        (exports.topic_publish, "message_value", 2),
        (stream_dump_routing, "record", 1),
    ],
)
def test_preserves_numeric_precision(spark, tmp_path, job, column, n_records):
    fields = {
        "claims": {"P1": [{"n": "NUMBER", "text": 'looks like "1e400", \\'}]},
        "more": ["NUMBER", None],
        **dict.fromkeys(SECTIONS, {}),
        "sitelinks": {"enwiki": {"title": "A", "n": "NUMBER"}},
    }
    lines = {
        f"{kind} {index}": json.dumps(
            {"type": kind, "id": f"{kind} {index}"} | fields
        ).replace('"NUMBER"', number)
        for index, number in enumerate(NUMBERS)
        for kind in ("item", "property")
    }
    world = write_dataset(
        tmp_path, page_dump=[page(1, "A")], entity_dump=lines.values()
    )
    records = [
        parse_json_exact(record)
        for (record,) in collect_rows(job(spark, world.folder).select(column))
    ]
    assert len(records) == n_records * len(NUMBERS)
    for record in records:
        assert {
            key: record[key] for key in record.keys() - {"wid", "title", "weight"}
        } == parse_json_exact(lines[record["id"]])


def test_parses_oversized_strings_and_keys_and_reports_deep_nesting(spark, tmp_path):
    extras = [
        {"text": 'a "b"\n' * 10 + "c" * 21_000_000},
        {"k" * 50_001: 1},
        {"deep": "NESTED"},
    ]
    nested = "[" * 1200 + "]" * 1200
    pages = [
        page(wid, "A", "B", **extra).replace('"NESTED"', nested)
        for wid, extra in enumerate(extras)
    ]
    entities = [
        make_item(f"Q{index}", **extra).replace('"NESTED"', nested)
        for index, extra in enumerate(extras)
    ]
    world = write_dataset(
        tmp_path,
        page_dump=pages,
        entity_dump=[*entities, entities[1][:-1], entities[2][:-1]],
    )

    assert_rows(
        page_records(spark, world.folder).select("wid", "n_links"), [(0, 1), (1, 1)]
    )
    records = dict(
        collect_rows(entity_language_trim(spark, world.folder).select("id", "record"))
    )
    assert [
        extras[index].items() <= json.loads(records[f"Q{index}"]).items()
        for index in (0, 1)
    ] == [True, True]
    problems = [
        ("pages", "too_deep"),
        ("entities", "too_deep"),
        *2 * [("entities", "invalid_json")],
    ]
    assert_rows(
        dump_validation(spark, world.folder).select("dump", "problem"), problems
    )


def test_exports_handle_embedded_line_breaks_consistently(spark, tmp_path):
    lines = [
        '{"type":"property",\n"id":"P1"}',
        '{"type":"property","id":"P2"},\r',
        '{"type":"property","id":"P3"}\r',
    ]
    lines += [
        '{"type":"property","id":"P\n4"}',
        '{"type":"property","id":"P5"}\n{"type":"property","id":"P6"}',
    ]
    pages = ['{"wid":1,\r\n"title":"A"}']
    world = write_dataset(
        tmp_path, entity_dump=[*lines, make_item("Q1", "A")], page_dump=pages
    )
    assert_rows(
        entity_records(spark, world.folder).select("id"), [("P1",), ("P3",), ("Q1",)]
    )
    assert_rows(
        exports.knowledge_graph_build(spark, world.folder).select("id"),
        [("P1",), ("P3",), ("Q1",)],
    )
    assert_rows(
        stream_dump_routing(spark, world.folder).select("id"), [("P1",), ("P3",)]
    )


def test_digests_match_iff_values_are_equal(spark):
    values = [
        *NUMBERS,
        *"100 1e2 100.00 1.0E+2 0 -0.0 0e99 0.001 1e-3 10e-4 -1e-3 1.5 15e-1 10e399 1e401".split(),
    ]
    values += [
        literal
        for n in (35, 36, 37, 38)
        for literal in (f"1e{n}", "1" + "0" * n, f"1e-{n}", f"0.{1:0{n}}")
    ]
    values += [
        "1.5" + "0" * 50,
        '"1e2"',
        '"\\u0031e2"',
        "null",
        "[1,2]",
        "[2,1]",
        '{"a":1,"b":2}',
        '{"b":2, "a":1e0}',
    ]
    lines = [*(f'{{"v":{value}}}' for value in values), "{}"]
    df = with_document(
        create_literal_table(spark, [(line,) for line in lines], "line string"), "line"
    )
    digests = dict(collect_rows(df.select("line", canonical_digest("line"))))
    assert [
        pair for pair in combinations(lines, 2) if digests[pair[0]] == digests[pair[1]]
    ] == [
        pair
        for pair in combinations(lines, 2)
        if parse_json_exact(pair[0]) == parse_json_exact(pair[1])
    ]


def test_only_numeric_literals_trigger_reparsing(spark):
    flagged_lines = [
        '{"a":1e4}',
        '{"a" :\t-0.5E-4}',
        "[1e4]",
        '{"a":[0,\n 1e4]}',
        '{"a":' + "7" * 38 + "}",
    ]
    safe_lines = [
        '{"hash":"3e4f"}',
        '{"id":"Q1$12E4-7"}',
        '{"a":[1,true]}',
        '{"a":"' + "7" * 50 + '"}',
    ]
    df = create_literal_table(
        spark, [(line,) for line in flagged_lines + safe_lines], "line string"
    )
    assert_rows(df.filter(may_be_rounded("line")), [(line,) for line in flagged_lines])


def test_verbatim_fields_preserve_source_text_and_match_serialized_values(spark):
    raw_fields = r'"z":[1e400,{"b":"}\\\",","a":null}],"id":"Q"'
    lines = [
        f'{{"labels":{{}}, {raw_fields},"wid":1}},',
        *(
            '{"a":1,"b":2,"a":3}',
            r'{"wid":1,"a":2}',
            '{"a":[1,\n2]}',
            ' {\t"a" : 1 } ',
            '{"a":1 ,"b":"é" }',
        ),
        *(
            "{}",
            '{"wid":1}',
            '{"":0}',
            f'{{"b":1,"a":{"[" * 30}{"]" * 30},"c":2}}',
            json.dumps({"a": ["\\"] * 50_000}),
        ),
    ]
    entities_df = parse_entities(
        create_literal_table(spark, [(line,) for line in lines], "line string")
    )
    rows = collect_rows(
        entities_df.select(
            other_fields_verbatim("wid").alias("cut"),
            other_fields("wid").alias("printed"),
        )
    )
    assert len(rows) == len(lines) and rows[0][0] == raw_fields
    for verbatim, serialized in rows:
        assert verbatim is serialized is None or (
            "\n" not in verbatim
            and parse_json_exact(f"{{{verbatim}}}")
            == parse_json_exact(f"{{{serialized}}}")
        )
