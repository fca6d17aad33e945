"""Small input tables for tests. All records, including truncated and corrupted ones, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model import ReferenceDataset

START = datetime(2024, 3, 1, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_DUMP = pa.schema({"line_no": pa.int64(), "line": pa.string()})
_EDIT = {"rev_id": pa.int64(), "edited_at": _TIME, "sent_at": _TIME}
_CONTENT = {"op": pa.string(), "editor": pa.string(), "line": pa.string()}
SCHEMAS = {
    "page_dump": _DUMP,
    "entity_dump": _DUMP,
    "page_dump_later": _DUMP,
    "entity_dump_later": _DUMP,
    "page_edits": pa.schema(_EDIT | _CONTENT),
    "entity_edits": pa.schema(_EDIT | {"entity_id": pa.string()} | _CONTENT),
    "build_profiles": pa.schema(
        {"profile": pa.string(), "languages": pa.string(), "tolerance": pa.float64()}
    ),
}


def write_dataset(directory, **tables):
    """Write all input tables, leaving omitted ones empty. Dumps are lists of lines, written in reverse order."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, []))
        if schema is _DUMP:
            rows = [
                {"line_no": 3 * index + 1, "line": line}
                for index, line in enumerate(rows)
            ][::-1]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return ReferenceDataset(directory)


def page(wid, title, *targets, **fields):
    return json.dumps(
        {"wid": wid, "title": title, "links": [{"id": target} for target in targets]}
        | fields
    )


def make_statement(property_id, numeric_id, rank="normal"):
    value = {"entity-type": "item", "numeric-id": numeric_id}
    return {
        "mainsnak": {
            "property": property_id,
            "datavalue": {"value": value, "type": "entityid"},
        },
        "rank": rank,
    }


def make_literal_statement(value_type, value, **fields):
    return {
        "mainsnak": {
            "property": "P18",
            "datavalue": {"value": value, "type": value_type},
        }
    } | fields


def make_item(id_, english_title=None, facts=(), names=None, **fields):
    """Build an item JSON line. `facts` holds `make_statement` argument tuples; `names` maps languages to labels."""
    record = {"type": "item", "id": id_, "claims": {}}
    record["labels"] = {
        language: {"language": language, "value": name}
        for language, name in (names or {}).items()
    }
    if english_title is not None:
        record["sitelinks"] = {
            "enwiki": {"site": "enwiki", "title": english_title},
            "dewiki": {"title": "anders"},
        }
    for fact in facts:
        record["claims"].setdefault(fact[0], []).append(make_statement(*fact))
    return json.dumps(record | fields, ensure_ascii=False)


def make_edit(rev_id, offset_seconds, line, op="edit", entity_id=None, delay=1.5):
    edited_at = START + timedelta(seconds=offset_seconds)
    timestamps = {
        "edited_at": edited_at,
        "sent_at": edited_at + timedelta(seconds=delay),
    }
    return {
        "rev_id": rev_id,
        "entity_id": entity_id,
        "op": op,
        "line": line,
    } | timestamps


SPECIAL_CHARS_TITLE = ' Say "hi",\\ \r\n\t世界 😀 '

EDGE_CASE_PAGES = [
    "",
    " \t ",
    "null",
    "42",
    '[{"wid":7,"title":"In a list"}]',
    '{"wid":8,"title":"Cut o',
    '{"wid":9,"title":"Trailing"} x',
    '{"wid":9,"title":"Trailing"},',
    '{"wid":9}{"wid":10}',
    "{'wid':9}",
    "{}",
    *(
        page(wid, "Bad wid", "T1")
        for wid in (
            "w1",
            "",
            " 5",
            "5\n",
            "1.0",
            2.5,
            3.0,
            True,
            [],
            {},
            2**63,
            str(2**63),
        )
    ),
    page("+0101", "Signed", "T1"),
    page(-102, "Negative", "T1", "Signed"),
    page(2**63 - 1, "Largest", "Negative", "Smallest"),
    page(-(2**63), "Smallest", "Largest"),
    page(None, "No wid", "T2", "T3"),
    page(103, None, "No wid", "xxx"),
    page(104, 3007, 3007, "3007", True),
    page(105, True, "T1"),
    page(106, {"text": "Nested"}, "T1"),
    page(107, "", "T1", ""),
    page(108, "x", "T2"),
    page(
        109,
        "Odd links",
        links=[
            None,
            5,
            "T1",
            [],
            {},
            {"id": None},
            {"id": {}},
            {"ID": "T1"},
            {"id": "T1"},
        ],
    ),
    page(
        150,
        "Labels",
        links=[
            {"id": "T1", "label": " A  b"},
            {"id": "T2", "label": "a B"},
            {"label": 7},
            {"id": 5},
        ],
    ),
    page(
        151,
        "More labels",
        links=[
            {"id": "T2", "label": " "},
            {"id": "Nowhere", "label": "a b"},
            {"label": {}},
        ],
    ),
    page(110, "Object links", links={"id": "T1"}),
    page(111, "Text links", links=""),
    page(112, "Null links", links=None),
    '{"wid":1,"wid":113,"title":"First","title":"Last","Title":"Other","links":[{"id":"T9","id":"T1"}]}',
    ' { "wid" : 114 , "title" : "Caf\\u00e9 au lait" } ',
    page(
        115,
        "CAFÉ AU LAIT",
        "Café au lait",
        "Café_au  lait#Milk",
        " café au lait",
        "#Top",
        "Nowhere",
    ),
    page(116, SPECIAL_CHARS_TITLE, "T1", "Nowhere", "Nowhere", "ΟΔΟΣ"),
    page(117, "οδος"),
    page(119, "Shared", "T4"),
    page(118, "Shared", "T5"),
    page(118, "Second title", "Shared"),
    *2 * [page(120, "Twice", "T1", "Twice")],
    page(121, "Self", "Self"),
    page(122, "Isle A", "Isle B"),
    page(123, "Isle B", "Isle A"),
    page(124, "Mill (river)"),
    page(125, "Hill (north)"),
    page(126, "Hill (south)"),
    *(
        page(
            130 + n,
            f"Hop {n}",
            f"Hop {n + 1}",
            redirect=f"Hop {n + 1}" if n < 6 else "T1",
        )
        for n in range(7)
    ),
    page(140, "Loop A", redirect="Loop B"),
    page(141, "Loop B", redirect="Loop A"),
    page(142, "Into loop", "Hop 0", redirect="Loop A"),
    page(143, "Own loop", redirect="Own loop"),
    page(144, "Broken", redirect="Nowhere"),
    page(145, "Was redirect", redirect="T1"),
    page(146, "Was redirect", redirect=""),
    page(147, "Odd redirect", redirect={"to": "T1"}),
]

_EDGE_CASE_STATEMENTS = [
    None,
    "withdrawn",
    {},
    {"mainsnak": []},
    {"mainsnak": {"property": "P5"}, "rank": 7},
    {"mainsnak": {"property": "P5", "datavalue": {"value": None, "type": {}}}},
    {"mainsnak": {"property": "P5", "datavalue": {"value": "text", "type": "string"}}},
    {
        "mainsnak": {
            "property": "P5",
            "datavalue": {"value": {"entity-type": "Item", "numeric-id": 1}},
        }
    },
    {
        "mainsnak": {
            "property": "P5",
            "datavalue": {"value": {"entity-type": "item", "id": "Q3"}},
        }
    },
    make_statement(None, 2),
    make_statement(["P5"], 3),
    make_statement(9, "4"),
    make_statement("[]", "{}"),
    make_statement("P9", 2**63 - 1),
    make_statement("P5", {"n": 1}),
]

_LITERAL_STATEMENTS = [
    make_literal_statement(
        "time",
        {"time": "+1968-10-04T00:00:00Z", "precision": 11},
        references=[{}],
        qualifiers={"P1": []},
    ),
    make_literal_statement(
        "time",
        {"time": "-13798000000-00-00T00:00:00Z", "precision": 3},
        references=[],
        qualifiers=[1],
    ),
    make_literal_statement("time", {"time": "soon", "precision": "high"}),
    make_literal_statement("quantity", {"amount": "-1.5", "unit": "1"}),
    make_literal_statement("quantity", {"amount": "many"}),
    make_literal_statement("coordinate", {"latitude": 45, "longitude": -86.754}),
    make_literal_statement("monolingualtext", {"text": "世界", "language": "zh"}),
    make_literal_statement("string", {"text": "nested"}),
]

EDGE_CASE_ENTITIES = [
    "",
    "  ",
    ",",
    " [",
    "],",
    "null,",
    '"removed",',
    '[{"type":"item","id":"Q900"}],',
    '{"type":"item","id":"Q901","labels":{"e',
    '{"type":"item","id":"Q902"},,',
    '{"type":"item","id":"Q903"}, ',
    "{},",
    '{"type":"lexeme","type":"item","id":"Q1","id":"Q904","ID":"Q2","labels":{"en":{"value":"a"},"en":null}}',
    '{"type":"item","id":"Q926","claims":{"P5":[1]},"claims":{ "P6" : [{"a":1,"a":"\\n\\u00e9"}] }}',
    '{"type":"property","id":"P78","claims":{"P5":[1]},"claims":"{none"}',
    make_item(
        "P79",
        type="property",
        claims={
            "P5": [
                {"n": 10**19 + 1, "x": -1e-7, "none": None, "text": SPECIAL_CHARS_TITLE}
            ]
        },
    ),
    make_item("Q905", "T1", [("P1", 1)], type="Item"),
    make_item("Q1", "T9", [("P1", 2)], type="lexeme"),
    make_item("Q906", type=None),
    make_item(None, "T2", [("P5", 1), ("P1", 3)]),
    make_item(907, 3007, [("P5", 1)], {"en": 12, "zh": False}),
    make_item("", "Isle A", [("P5", 2)]),
    make_item({"n": 1}, "Twice"),
    make_item(
        "Q908",
        "Shared",
        claims={
            "P5": _EDGE_CASE_STATEMENTS,
            "P6": make_statement("P6", 1),
            "P7": [],
            "P8": None,
        },
    ),
    make_item("Q909", "Shared", labels=[], descriptions="", aliases=None, claims=[]),
    make_item("Q910", sitelinks={"enwiki": "T3"}),
    make_item("Q911", sitelinks={"enwiki": None, "zhwiki": {"title": "頁"}}),
    make_item(
        "Q912",
        sitelinks={"enwiki": {"site": "enwiki"}, "ENWIKI": {"title": "T4"}, "wiki": {}},
    ),
    make_item("Q913", "", names={"en": ""}),
    make_item("Q914", "T5", title="Own title", wid=77, weight=2.25),
    make_item("Q915", "T5", title=[], wid="78", weight="heavy"),
    make_item("Q916", "T6", title=None, wid=1.5, weight=3, rev_id="own", edited_at=0),
    make_item(
        "Q917",
        SPECIAL_CHARS_TITLE,
        [("", 918), ("P5", 917)],
        more={"n": 10**19 + 1, "all": [1, "2", None, {}], "": 1e-3},
    ),
    make_item(
        "Q918",
        "No wid",
        [("P5", 1), ("P4", 1)],
        {"en-gb": "colour", "en-ca": "", "zh-hant": "繁", "zh-hans": "简"},
    ),
    make_item(
        "Q919",
        "Nowhere",
        [("P5", 999)],
        {"EN": "loud", "zh": "只有", " de": "spaced", "JA": "upper", "ja": "lower"},
    ),
    make_item("Q920", names={"en": " MILL (building)"}),
    make_item(
        "Q921",
        names={"en": "Hill"},
        descriptions={"en": {"value": "a rise"}, "zh": {"value": None}},
    ),
    make_item(
        "Q922",
        "οδος",
        aliases={
            "en": [{"value": "Name  1 "}, None, {"value": " "}, {"value": "NAME 1"}],
            "zh": {},
        },
    ),
    *2 * [make_item("Q923", "Twice", [("P5", 1), ("P5", 1)])],
    make_item("Q924", "T7", [("P1", 1), ("P6", 2)], {"en": "Older"}),
    make_item(
        "Q924",
        "T8",
        [("P1", 2), ("P6", 3, "deprecated"), ("P7", 4, "preferred"), ("P7", 5)],
        {"en": "Newer"},
    ),
    make_item(
        "Q925",
        claims={
            "P6": [make_statement("P6", 1), {"rank": "preferred"}],
            "P7": [make_statement("P7", 1, "odd")],
        },
    ),
    *(make_item(f"Q{930 + n}", facts=[("P2", 931 + n)]) for n in range(9)),
    make_item(
        "Q927", "T5", names={"en": " HILL"}, descriptions={"en": {"value": "A  rise"}}
    ),
    make_item("Q928", claims={"P18": _LITERAL_STATEMENTS}),
    make_item("Q939", facts=[("P2", 936), ("P2", 1)]),
    make_item(
        "Q940",
        "Largest",
        [("P2", 940), ("P1", 940), ("P1", 930), ("P1", 933), ("P4", 999)],
    ),
    make_item("Q941", "Mill (river)", [("P4", 998)], type="lexeme"),
    make_item("Q942", "Hill (east)", [("P4", 997)]),
    make_item(
        "P1", facts=[("P5", 1)], names={"en": "is a", "fr": "est un"}, type="property"
    ),
    make_item("P5", names={"en": "first name"}, type="property"),
    make_item(
        "P5",
        "T1",
        names={"zh": "五"},
        type="property",
        wid=1,
        dest="Q1",
        descriptions={"en": {"value": "fifth"}},
    ),
    make_item("P77", type="property"),
    make_item(None, type="property"),
]

PROFILES = [
    {"profile": "plain", "languages": None, "tolerance": None},
    {"profile": "../by hand *", "languages": "en, de,JA,ja,ja,,`", "tolerance": 0.15},
    {"profile": "", "languages": "zh", "tolerance": 0.05},
    {"profile": "none", "languages": "", "tolerance": 0.01},
    {"profile": "zero", "languages": "en", "tolerance": 0.0},
    {"profile": "negative", "languages": "en", "tolerance": -1.0},
    {"profile": "no number", "languages": "en", "tolerance": float("nan")},
]

SECONDS_PER_DAY = 86_400

EDGE_CASE_PAGE_EDITS = [
    make_edit(9001, 100, None),
    make_edit(9002, 200, '{"wid":3,"title":"Cut o', "create"),
    make_edit(9003, 300, page("w3", "Bad wid"), "move"),
    make_edit(9004, 400, "", "create"),
    make_edit(9005, 500, None, "delete"),
    make_edit(9007, 700, page(121, "Self"), "delete"),
    make_edit(9006, 600, page(121, "Self", "T1"), delay=3 * SECONDS_PER_DAY),
    make_edit(9008, 800, page(999, "Never seen"), "delete"),
    make_edit(9009, 900, page(122, "Isle A"), "Delete"),
    *3 * [make_edit(9010, 36_000, page(500, "Shared", "Fleeting"), "create")],
    make_edit(9011, 2 * SECONDS_PER_DAY, page(500, "Shared", "T1")),
    make_edit(9012, 50_000, page(501, ""), "create"),
    make_edit(-5, 60_000, page(502, "T7", "T7"), "move", delay=2 * SECONDS_PER_DAY),
]

EDGE_CASE_ENTITY_EDITS = [
    make_edit(9001, 100, None, entity_id="Q2"),
    make_edit(9002, 200, '{"type":"item","id":"Q3","cla', entity_id="Q3"),
    make_edit(9003, 300, "[", entity_id="Q4"),
    make_edit(9004, 400, " ", entity_id="Q5"),
    make_edit(9005, 500, "[1]", entity_id="Q6"),
    make_edit(9007, 700, make_item("Q923", "T1", [("P5", 9)]), "delete", "Q923"),
    make_edit(
        9006,
        600,
        make_item("Q923", "T1", [("P5", 8)]),
        entity_id="Q923",
        delay=3 * SECONDS_PER_DAY,
    ),
    make_edit(
        9008,
        800,
        make_item("Q1", "T2", [("P5", 3)]) + ",",
        entity_id="Q950",
        delay=3600,
    ),
    make_edit(
        9009,
        900,
        make_item("Q924", "T8", [("P1", 2)], type="lexeme"),
        entity_id="Q924",
        delay=3600.001,
    ),
    make_edit(
        9010,
        36_000 - 3600,
        make_item("Q951", "Shared"),
        "create",
        "Q951",
        delay=2 * SECONDS_PER_DAY,
    ),
    make_edit(
        9011,
        36_000 - 1800,
        make_item("Q951", "Shared", title="Own", wid=1, weight=9, rev_id=1),
        entity_id="Q951",
    ),
    make_edit(9012, 36_000 + 1, make_item("Q951", "Shared"), entity_id="Q951"),
    *2
    * [make_edit(9013, 36_000 + 3600, make_item("Q952", "Shared"), entity_id="Q952")],
    make_edit(9014, 36_000 + 3601, make_item("Q952", "Shared"), entity_id="Q952"),
    make_edit(9015, 50_000, make_item("Q953", ""), entity_id="Q953"),
    make_edit(9018, 35_999.000_001, make_item("Q954", "Shared"), entity_id="Q954"),
    make_edit(9017, 53_600, make_item("Q953"), entity_id="Q953"),
    make_edit(9016, 51_800, None, "delete", "Q953", delay=2 * SECONDS_PER_DAY),
]


def reformat_json(line):
    """Reserialize the same JSON value with different key order, whitespace and escaping."""
    try:
        return json.dumps(json.loads(line), sort_keys=True, separators=(" ,", " :"))
    except ValueError:
        return line


def make_edge_case_tables(size=40, seed=1):
    """Combine the edge-case rows with random pages, items and edits skewed towards a few hot keys."""
    rng = Random(seed)

    def sample_id():
        return 1 + int(size * rng.random() ** 2)

    def random_page(wid, title):
        return page(wid, title, *(f"T{sample_id()}" for _ in range(rng.randrange(7))))

    def random_item(numeric_id):
        facts = [("P1", rng.randint(1, 3)), ("P4", rng.randint(1, 2))][
            : rng.randrange(4)
        ]
        facts += [
            (f"P{rng.randint(5, 8)}", sample_id()) for _ in range(rng.randrange(6))
        ]
        labels = {
            language: f"Name {sample_id()}"
            for language in ("en", "zh", "de")
            if rng.random() < 0.7
        }
        return make_item(
            f"Q{numeric_id}",
            f"T{numeric_id}" if numeric_id % 7 else None,
            facts,
            labels,
        )

    def random_edits(make_line, ops):
        for rev_id in range(1, 3 * size):
            numeric_id = sample_id()
            op = rng.choice(ops)
            delay = rng.choice([1, 1, 90, 2 * SECONDS_PER_DAY])
            row = make_edit(
                rev_id,
                rev_id * 700,
                make_line(numeric_id, op),
                op,
                f"Q{numeric_id}",
                delay,
            )
            yield from rng.choice([1, 1, 1, 2]) * [row]

    def make_edited_page(wid, op):
        return random_page(wid, f"T{sample_id() if op == 'move' else wid}")

    ids = range(1, size + 1)
    return {
        "page_dump": [random_page(wid, f"T{wid}") for wid in ids] + EDGE_CASE_PAGES,
        "entity_dump": [
            "[",
            *(random_item(numeric_id) + "," for numeric_id in ids),
            "]",
            "[",
            *EDGE_CASE_ENTITIES,
            "]",
        ],
        "page_edits": [
            *random_edits(
                make_edited_page, ["edit", "edit", "create", "move", "delete"]
            ),
            *EDGE_CASE_PAGE_EDITS,
        ],
        "entity_edits": [
            *random_edits(
                lambda numeric_id, _: random_item(numeric_id),
                ["edit", "edit", "edit", "create", "delete"],
            ),
            *EDGE_CASE_ENTITY_EDITS,
        ],
        "build_profiles": PROFILES,
        "page_dump_later": [random_page(wid, f"T{wid}") for wid in range(5, size + 5)]
        + EDGE_CASE_PAGES,
        "entity_dump_later": [
            *map(random_item, range(5, size + 5)),
            *map(reformat_json, EDGE_CASE_ENTITIES),
        ],
    }


_FUZZ_VALUES = [
    None,
    True,
    0,
    -7,
    2.5,
    2**63,
    10**25,
    "",
    "item",
    "{}",
    "[1",
    "5",
    SPECIAL_CHARS_TITLE,
    "\0\u2028",
    [],
    {},
    [{}],
]


def make_fuzzed_tables(size=1500, seed=2):
    """Fuzz valid JSON by replacing values at any depth, duplicating or dropping keys, and truncating lines."""
    rng = Random(seed)

    def fuzz_json(value):
        if rng.random() < 0.06:
            return json.dumps(rng.choice(_FUZZ_VALUES), ensure_ascii=rng.random() < 0.5)
        if isinstance(value, list):
            return f"[{','.join(map(fuzz_json, value))}]"
        if isinstance(value, dict):
            keys = [key for key in value for _ in range(rng.choice([0, 2, *10 * [1]]))]
            return (
                "{"
                + " , ".join(
                    f"{json.dumps(key)}: {fuzz_json(value[key])}" for key in keys
                )
                + "}"
            )
        return json.dumps(value)

    def generate_lines(make_line):
        for i in range(size):
            line = fuzz_json(json.loads(make_line(i)))
            yield line[: rng.randrange(len(line))] if rng.random() < 0.05 else line

    facts = [("P1", 1), ("P1", 2), ("P5", 3)]
    labels = {"en": "a", "zh": "b", "de": "c"}
    return {
        "page_dump": generate_lines(
            lambda i: page(i, f"T{i}", "T1", f"T{i // 2}", "5")
        ),
        "entity_dump": generate_lines(
            lambda i: make_item(
                f"Q{i // 2}", f"T{i}", facts, labels, title="Own", wid=1
            )
        ),
    }
