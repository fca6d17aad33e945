"""Tests for the data quality audits of the page and entity dumps."""

import re
import unicodedata
from collections import Counter
from itertools import pairwise

from knotwork.audits import census, duplicates, evidence, matching, validation
from tests.compare import assert_rows
from tests.model import (
    INVALID,
    Entity,
    get_path,
    elements,
    group_by_key,
    load_json,
    read_wid,
    normalize_search_term,
    get_object,
    text,
)
from tests.test_graph import weakly_connected_components

JSON_KINDS = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def find_failed_checks(dump, line):
    if dump == "entities" and line in ("[", "]"):
        return []
    line = line.removesuffix(",") if dump == "entities" else line
    record = load_json(line)
    if not isinstance(record, dict):
        return [
            (
                "blank"
                if not line.strip()
                else "invalid_json" if record is INVALID else "not_object"
            )
        ]
    entity = Entity(None, record)
    is_missing_title = (
        entity.has_link and text(record, "sitelinks", "enwiki", "title") is None
    )
    checks = {
        "pages": {
            "bad_wid": read_wid(record) is None,
            "no_wid": get_path(record, "wid") is None,
            "no_title": text(record, "title") is None,
            "links_not_list": not isinstance(get_path(record, "links"), list | None),
            "link_without_id": any(
                text(link, "id") is None for link in elements(record, "links")
            ),
        },
        "entities": {
            "no_id": entity.id is None,
            "no_type": entity.type is None,
            "bad_english_link": entity.type == "item" and is_missing_title,
        },
    }
    return [name for name, failed in checks[dump].items() if failed]


def test_dump_validation(spark, world):
    rejection_reasons = {
        "pages": ("invalid_json", "bad_wid"),
        "entities": ("invalid_json", "not_object"),
    }
    expected = [
        (dump, line_no, problem, problem in rejection_reasons[dump])
        for dump, table in (("pages", "page_dump"), ("entities", "entity_dump"))
        for line_no, line in world.lines(table)
        for problem in find_failed_checks(dump, line)
    ]
    assert_rows(validation.dump_validation(spark, world.folder), expected)


def test_dump_field_census(spark, world):
    pages = [
        ("page", line_no, load_json(line)) for line_no, line in world.lines("page_dump")
    ]
    records = [row for row in pages if isinstance(row[2], dict)]
    records += [
        (entity.route, entity.line_no, entity.record) for entity in world.entities
    ]
    totals = Counter(kind for kind, _, _ in records)
    lines_by_field = group_by_key(
        ((kind, field, JSON_KINDS.get(type(value), "number")), line_no)
        for kind, line_no, record in records
        for field, value in record.items()
    )
    expected = [
        (*key, len(lines), len(lines) / totals[key[0]], min(lines))
        for key, lines in lines_by_field.items()
    ]
    assert_rows(census.dump_field_census(spark, world.folder), expected)


def test_language_coverage(spark, world):
    records = [item.record for item in world.latest_items.values()]
    sections = ("labels", "descriptions", "aliases")
    expected = []
    for language in {
        key
        for record in records
        for section in sections
        for key in get_object(record, section)
    }:
        counts = [
            sum(language in get_object(record, section) for record in records)
            for section in sections
        ]
        n_sitelinks = sum(
            language + "wiki" in get_object(record, "sitelinks") for record in records
        )
        labels = [get_object(record, "labels") for record in records]
        coverage_gain = sum(
            language in keys and "en" not in keys and "zh" not in keys
            for keys in labels
        )
        expected.append(
            (language, *counts, n_sitelinks, coverage_gain, counts[0] / len(records))
        )
    assert_rows(census.language_coverage(spark, world.folder), expected)


def test_dump_key_conflicts(spark, world):
    keys = [
        (("page_wid", str(page.wid)), (page.line_no, page.title))
        for page in world.pages
    ]
    keys += [
        (("page_title", page.title), (page.line_no, page.wid)) for page in world.pages
    ]
    keys += [
        (("item_id", item.id), (item.line_no, item.title_key))
        for item in world.items
        if item.id is not None
    ]
    keys += [
        (("item_title", item.title_key), (item.line_no, item.id))
        for item in world.items
        if item.title_key
    ]
    expected = [
        (
            *key,
            len(lines),
            len({value for _, value in lines} - {None}),
            lines[0][0],
            lines[-1][0],
        )
        for key, lines in group_by_key(keys).items()
        if len(lines) > 1
    ]
    assert_rows(matching.dump_key_conflicts(spark, world.folder), expected)


def test_item_page_match_audit(spark, world):
    page_counts = Counter(page.title for page in world.pages)
    item_counts = Counter(item.title_key for item in world.items)
    expected = []
    for title in {*page_counts, *item_counts}:
        n_joined = page_counts[title] * item_counts[title]
        status = {
            0: "page_only" if page_counts[title] else "item_only",
            1: "matched",
        }.get(n_joined, "multiplied")
        expected.append(
            (title, page_counts[title], item_counts[title], n_joined, status)
        )
    assert_rows(matching.item_page_match_audit(spark, world.folder), expected)
    assert sum(row[3] for row in expected) == len(world.item_records())


def test_sitelink_suggestions(spark, world):
    def normalize_name(name):
        return name.split(" (")[0].strip(" ").lower()

    items = world.latest_items.values()
    titles = world.graph.dictionary
    linked_titles = {item.title_key for item in items} - {""}
    unlinked_items = group_by_key(
        (normalize_name(i.label("en")), i)
        for i in items
        if not i.title_key and i.label("en") is not None
    )
    unlinked_titles = group_by_key(
        (normalize_name(title), title) for title in titles if title not in linked_titles
    )
    expected = [
        (
            candidates[0].id,
            candidates[0].label("en"),
            unlinked_titles[key][0],
            titles[unlinked_titles[key][0]],
        )
        for key, candidates in unlinked_items.items()
        if key and len(candidates) == 1 == len(unlinked_titles[key])
    ]
    assert_rows(matching.sitelink_suggestions(spark, world.folder), expected)


def test_dangling_relationship_ends(spark, world):
    exported_ids = {
        item.id
        for item in world.items
        if item.has_link and item.title_key in world.graph.dictionary
    }
    ids_with_title = {item.id for item in world.items if item.title_key}
    src_counts, dest_counts = (
        Counter(triple[index] for triple in world.relationships) for index in (0, 1)
    )

    def get_reason(id_):
        return (
            "no_page"
            if id_ in ids_with_title
            else "no_english_title" if id_ in world.latest_items else "no_item"
        )

    expected = [
        (id_, get_reason(id_), src_counts[id_], dest_counts[id_])
        for id_ in {*src_counts, *dest_counts} - exported_ids
    ]
    assert_rows(matching.dangling_relationship_ends(spark, world.folder), expected)


def test_duplicate_item_groups(spark, world):
    def get_match_keys(item, language):
        terms = (
            text(item.record, section, language, "value", default="")
            for section in ("labels", "descriptions")
        )
        title = text(item.record, "sitelinks", language + "wiki", "title")
        return [
            key
            for key in (
                (language, title),
                (language, *map(normalize_search_term, terms)),
            )
            if all(key)
        ]

    items = world.latest_items.values()
    ids_by_key = group_by_key(
        (key, item.id)
        for item in items
        for code in ("en", "zh")
        for key in get_match_keys(item, code)
    )
    edges = [pair for ids in ids_by_key.values() for pair in pairwise(ids)]
    groups = weakly_connected_components({id_ for pair in edges for id_ in pair}, edges)
    expected = [(id_, members[0], len(members)) for id_, members in groups.items()]
    assert_rows(duplicates.duplicate_item_groups(spark, world.folder), expected)


def test_statement_evidence(spark, world):
    flags = group_by_key(
        (
            text(statement, "mainsnak", "property", default=""),
            (
                bool(elements(statement, "references")),
                bool(get_object(statement, "qualifiers")),
                get_path(statement, "rank") == "deprecated",
            ),
        )
        for item in world.latest_items.values()
        for statements in item.claims.values()
        for statement in statements
        if isinstance(statement, dict)
    )
    counts = {
        prop: (len(rows), *map(sum, zip(*rows, strict=True)))
        for prop, rows in flags.items()
    }
    expected = [(prop, *row, row[1] / row[0]) for prop, row in counts.items()]
    assert_rows(evidence.statement_evidence(spark, world.folder), expected)
