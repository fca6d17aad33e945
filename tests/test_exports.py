"""Tests for the outputs of the knowledge graph build and related export jobs."""

import gzip
import json
import math
from unittest.mock import patch

import pytest

from knotwork.operators.keyed import lookup
from knotwork.plans import exports, graph_store, profiles, sample
from tests.compare import assert_rows, read_part_lines, collect_rows
from tests.conftest import DATASETS
from tests.model import group_by_key, read_page, get_object, text
from tests.samples import make_item, page, write_dataset


def join_sorted_keys(keys):
    return ",".join(sorted(keys))


def label(record, language="en"):
    return text(record, "labels", language, "value")


def page_fields(record):
    wid, weight = record["wid"], record["weight"]
    is_valid_wid = type(wid) is int and -(2**63) <= wid < 2**63
    is_numeric = type(weight) in (int, float)
    return (
        wid if is_valid_wid else None,
        text(record, "title"),
        float(weight) if is_numeric else None,
    )


def expected_records(world, languages=("en", "zh"), tolerance=0.01):
    return {
        "properties": [entity.trimmed(languages).record for entity in world.properties],
        "relationships": [
            {"src": src, "dest": dest, "property": prop}
            for src, dest, prop in world.relationships
        ],
        "items": world.item_records(languages, tolerance),
    }


def subject_fields(output, record):
    return (
        tuple(record.values())
        if output == "relationships"
        else (text(record, "id"), None, None)
    )


def weight_sum(output, records):
    return (
        float(sum(page_fields(record)[2] or 0 for record in records))
        if output == "items"
        else None
    )


def test_knowledge_graph_build(spark, world):
    expected = [
        (
            output,
            *subject_fields(output, r),
            label(r),
            *(page_fields(r) if output == "items" else [None] * 3),
            r,
        )
        for output, records in expected_records(world).items()
        for r in records
    ]
    assert_rows(
        exports.knowledge_graph_build(spark, world.folder),
        expected,
        json_column="record",
    )


def test_property_export(spark, world):
    expected = []
    for record in expected_records(world)["properties"]:
        terms = (
            label(record),
            label(record, "zh"),
            text(record, "descriptions", "en", "value"),
        )
        expected.append(
            (
                text(record, "id"),
                *terms,
                join_sorted_keys(record["labels"]),
                join_sorted_keys(record),
                record,
            )
        )
    assert_rows(
        exports.property_export(spark, world.folder), expected, json_column="record"
    )


def test_relationship_export(spark, world):
    assert_rows(exports.relationship_export(spark, world.folder), world.relationships)


@pytest.mark.parametrize("world", sorted({*DATASETS, "scrambled"}), indirect=True)
def test_item_export(spark, world):
    expected = [
        (
            *page_fields(r),
            text(r, "id"),
            label(r),
            label(r, "zh"),
            join_sorted_keys(r),
            r,
        )
        for r in world.item_records()
    ]
    assert_rows(
        exports.item_export(spark, world.folder), expected, json_column="record"
    )


def test_topic_publish(spark, world):
    expected = [
        (output, None, record, *subject_fields(output, record))
        for output, records in expected_records(world).items()
        for record in records
    ]
    assert_rows(
        exports.topic_publish(spark, world.folder),
        expected,
        json_column="message_value",
    )


def test_knowledge_graph_restart(spark, world):
    expected = []
    for output, records in expected_records(world).items():
        ids = {subject_fields(output, record)[0] for record in records} - {None}
        expected.append(
            (
                output,
                2 if output == "items" else 1,
                len(records),
                len(ids),
                weight_sum(output, records),
            )
        )
    assert_rows(exports.knowledge_graph_restart(spark, world.folder), expected)


def test_profile_builds(spark, world):
    expected = []
    for profile in world.rows("build_profiles"):
        languages = (
            "en,zh" if profile["languages"] is None else profile["languages"]
        ).split(",")
        tolerance = 0.01 if profile["tolerance"] is None else profile["tolerance"]
        if tolerance > 0:
            for output, records in expected_records(
                world, set(languages) - {""}, tolerance
            ).items():
                sizes = [
                    sum(len(get_object(record, name)) for record in records)
                    for name in ("labels", "sitelinks")
                ]
                expected.append(
                    (
                        profile["profile"],
                        output,
                        len(records),
                        *sizes,
                        weight_sum(output, records),
                    )
                )
    assert_rows(profiles.profile_builds(spark, world.folder), expected)


def test_graph_store_export(spark, world):
    nodes = world.weighted_items
    node_indices = {id_: index for index, id_ in enumerate(sorted(nodes))}
    out_edges = group_by_key(
        (src, (dest, prop))
        for src, dest, prop in set(world.relationships)
        if dest in nodes
    )
    expected = [
        (src, dest, prop, node_indices[src], node_indices.get(dest), title, weight)
        for src, (title, _, weight) in nodes.items()
        for dest, prop in out_edges[src] or [(None, None)]
    ]
    assert_rows(graph_store.graph_store_export(spark, world.folder), expected)


def test_dump_sample(spark, world):
    pages = [
        (page.title, ("pages", page.line_no, "page", page.title))
        for page in world.pages
    ]
    items = [
        (i.title_key or i.line_no, ("entities", i.line_no, "item", i.title_key or None))
        for i in world.items
    ]
    groups = group_by_key(pages + items).values()
    sampled_rows = set(collect_rows(sample.dump_sample(spark, world.folder)))
    sampled_groups = [lines for lines in groups if lines[0] in sampled_rows]
    properties = [
        ("entities", entity.line_no, "property", None) for entity in world.properties
    ]
    assert_rows(
        sample.dump_sample(spark, world.folder),
        properties + [line for lines in sampled_groups for line in lines],
    )
    assert abs(len(sampled_groups) - len(groups) / 10) <= 1.5 * math.sqrt(len(groups))


def test_sample_is_written_in_dump_format(spark, built, tmp_path):
    sampled_keys = {
        row[:2]
        for row in collect_rows(
            sample.dump_sample(spark, built.folder, 0.5, 7, f"{tmp_path}/sample")
        )
    }
    entities = [
        entity.record
        for entity in built.entities
        if ("entities", entity.line_no) in sampled_keys
    ]
    lines = read_part_lines(tmp_path / "sample/entities")
    assert json.loads("".join(lines)) == entities and len(lines) == len(entities) + 2
    pages = [
        (page.wid, page.title, page.targets)
        for page in built.pages
        if ("pages", page.line_no) in sampled_keys
    ]
    assert [
        (p.wid, p.title, p.targets)
        for p in map(read_page, read_part_lines(tmp_path / "sample/pages"))
    ] == pages


def test_profiles_share_one_title_lookup_and_write_gzip_output(spark, tmp_path):
    build_profiles = [
        {"profile": codes, "languages": codes, "tolerance": 0.15}
        for codes in ("en", "de,en")
    ]
    dumps = {
        "page_dump": [page(1, "A", "A")],
        "entity_dump": [make_item("Q1", "A", names={"en": "a", "de": "b"})],
    }
    world = write_dataset(tmp_path, build_profiles=build_profiles, **dumps)
    with patch("knotwork.plans.records.lookup", wraps=lookup) as lookup_spy:
        profiles.profile_builds(spark, world.folder, str(tmp_path))
    assert lookup_spy.call_count == 1
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("profile-en/items/part-*")
    )
    assert (
        list(map(json.loads, content.splitlines()))
        == expected_records(world, {"en"}, 0.15)["items"]
    )
