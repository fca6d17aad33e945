"""Tests for parsing pages, entities, statements and edges from the dumps."""

from collections import Counter

import pytest

from knotwork.operators import claims, entities, languages, links, pages
from tests.compare import assert_rows
from tests.conftest import DATASETS
from tests.model import get_path, parse_relationship, get_object, text


@pytest.fixture(params=sorted({*DATASETS, "scrambled"}))
def world(request, open_world):
    """Extend the shared fixture with a dataset of randomly corrupted lines."""
    return open_world(request.param)


def join_sorted_keys(keys):
    return ",".join(sorted(keys))


def test_page_records(spark, world):
    expected = [
        (page.line_no, page.wid, page.title, len(page.targets)) for page in world.pages
    ]
    assert_rows(pages.page_records(spark, world.folder), expected)


def test_title_dictionary(spark, world):
    n_pages = Counter(page.title for page in world.pages)
    expected = [
        (title, wid, n_pages[title]) for title, wid in world.graph.dictionary.items()
    ]
    assert_rows(pages.title_dictionary(spark, world.folder), expected)


def test_link_edges(spark, world):
    assert_rows(
        links.link_edges(spark, world.folder),
        [(*edge, n) for edge, n in world.graph.edges.items()],
    )


def test_vertex_degrees(spark, world):
    edges = world.graph.edges
    out_degrees, in_degrees = (
        Counter(edge[endpoint] for edge in edges.elements()) for endpoint in (0, 1)
    )
    n_targets, n_sources = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )

    def get_role(wid):
        return (
            "dead_end"
            if not out_degrees[wid]
            else "inner" if in_degrees[wid] else "orphan"
        )

    expected = [
        (v, out_degrees[v], in_degrees[v], n_targets[v], n_sources[v], get_role(v))
        for v in {*out_degrees, *in_degrees}
    ]
    assert_rows(links.vertex_degrees(spark, world.folder), expected)


def test_entity_records(spark, world):
    last_line_nos = {
        (e.id, e.type): e.line_no for e in world.entities if e.id is not None
    }
    expected = [
        (
            e.line_no,
            e.id,
            e.type,
            e.route,
            last_line_nos.get((e.id, e.type)) == e.line_no,
        )
        for e in world.entities
    ]
    assert_rows(entities.entity_records(spark, world.folder), expected)


def test_item_title_keys(spark, world):
    expected = [
        (item.line_no, item.id, item.has_link, item.title_key) for item in world.items
    ]
    assert_rows(entities.item_title_keys(spark, world.folder), expected)


def test_entity_language_trim(spark, world):
    expected = [
        (
            e.line_no,
            e.id,
            join_sorted_keys(e.record),
            *(join_sorted_keys(get_object(e.record, s)) for s in languages.SECTIONS),
            e.record,
        )
        for e in (entity.trimmed() for entity in world.entities)
    ]
    assert_rows(
        languages.entity_language_trim(spark, world.folder),
        expected,
        json_column="record",
    )


def test_claim_statements(spark, world):
    def classify_statement(entity, statement):
        if entity.type != "item":
            return "not_on_item"
        if not isinstance(get_path(statement, "mainsnak"), dict):
            return "no_mainsnak"
        if get_path(statement, "mainsnak", "datavalue", "value") is None:
            return "no_value"
        return "relationship" if parse_relationship(statement) else "other_value"

    paths = [("mainsnak", "property"), ("rank",), ("mainsnak", "datavalue", "type")]
    expected = [
        (
            entity.line_no,
            key,
            index,
            entity.id,
            *(text(statement, *p) for p in paths),
            classify_statement(entity, statement),
        )
        for entity in world.entities
        for key, statements in entity.claims.items()
        for index, statement in enumerate(statements)
    ]
    assert_rows(claims.claim_statements(spark, world.folder), expected)
