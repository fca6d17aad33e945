"""Tests for the serving tables: rankings, name indexes and labelled relationships."""

import re
from collections import Counter
from itertools import accumulate

from knotwork.serving import link_labels, rankings, terms, triples, values
from tests.compare import assert_rows
from tests.model import (
    get_path,
    elements,
    parse_relationship,
    group_by_key,
    normalize_search_term,
    get_object,
    text,
)


def get_item_weight(world, id_):
    return world.weighted_items[id_][2] if id_ in world.weighted_items else 0.0


def sort_by_weight_desc(world, ids):
    return sorted(
        set(ids), key=lambda id_: (-round(get_item_weight(world, id_), 6), id_)
    )


def extract_terms(entity):
    for language in ("en", "zh"):
        terms_by_kind = {
            "label": [entity.label(language)],
            "description": [text(entity.record, "descriptions", language, "value")],
            "alias": [
                text(alias, "value")
                for alias in elements(entity.record, "aliases", language)
            ],
            "sitelink": [text(entity.record, "sitelinks", language + "wiki", "title")],
        }
        for kind, candidates in terms_by_kind.items():
            yield from (
                (kind, language, index, term)
                for index, term in enumerate(candidates)
                if term is not None
            )


def test_item_ranking(spark, world):
    ranked_ids = sort_by_weight_desc(world, world.weighted_items)
    running_totals = list(accumulate(get_item_weight(world, id_) for id_ in ranked_ids))
    expected = [
        (id_, *world.weighted_items[id_], i + 1, running_totals[i] / running_totals[-1])
        for i, id_ in enumerate(ranked_ids)
    ]
    assert_rows(rankings.item_ranking(spark, world.folder), expected)


def test_top_items_per_class(spark, world):
    weighted_items = world.weighted_items
    expected = []
    for class_id, members in group_by_key(
        (dest, src) for src, dest in world.related_by("P1") if src in weighted_items
    ).items():
        class_label = (
            world.latest_items[class_id].label("en")
            if class_id in world.latest_items
            else None
        )
        for rank, id_ in enumerate(sort_by_weight_desc(world, members)[:10], 1):
            expected.append(
                (
                    class_id,
                    rank,
                    class_label,
                    id_,
                    weighted_items[id_][0],
                    weighted_items[id_][2],
                    len(members),
                )
            )
    assert_rows(rankings.top_items_per_class(spark, world.folder), expected)


def test_item_neighbours(spark, world):
    edges_by_pair = group_by_key(
        entry
        for src, dest, prop in world.relationships
        for entry in (((src, dest), ("out", prop)), ((dest, src), ("in", prop)))
    )
    neighbours_by_item = group_by_key(
        (a, b)
        for a, b in edges_by_pair
        if a != b and a in world.latest_items and b in world.weighted_items
    )
    expected = []
    for id_, neighbours in neighbours_by_item.items():
        for rank, neighbour in enumerate(
            sort_by_weight_desc(world, neighbours)[:10], 1
        ):
            directions, properties = map(
                set, zip(*edges_by_pair[id_, neighbour], strict=True)
            )
            direction = "both" if len(directions) == 2 else directions.pop()
            expected.append(
                (
                    id_,
                    rank,
                    neighbour,
                    get_item_weight(world, neighbour),
                    direction,
                    ",".join(sorted(properties)),
                )
            )
    assert_rows(rankings.item_neighbours(spark, world.folder), expected)


def test_entity_terms(spark, world):
    expected = [
        (e.line_no, *key, e.id, term)
        for e in world.items + world.properties
        for *key, term in extract_terms(e)
    ]
    assert_rows(terms.entity_terms(spark, world.folder), expected)


def test_name_index(spark, world):
    ids_by_name = group_by_key(
        ((language, normalize_search_term(term)), id_)
        for id_, item in world.latest_items.items()
        for kind, language, _, term in extract_terms(item)
        if kind in ("label", "alias") and term.strip(" ")
    )
    expected = []
    for key, ids in ids_by_name.items():
        ranked_ids = sort_by_weight_desc(world, ids)
        weights = [get_item_weight(world, id_) for id_ in ranked_ids]
        expected.append(
            (*key, len(ranked_ids), ranked_ids[0], weights[0], sum(weights))
        )
    assert_rows(terms.name_index(spark, world.folder), expected)


def test_label_fallbacks(spark, world):
    expected = []
    for id_, item in world.latest_items.items():
        for language, fallback_language in (("en", "zh"), ("zh", "en")):
            variants = sorted(
                key
                for key in get_object(item.record, "labels")
                if key.startswith(language + "-")
            )
            candidates = [
                (item.label(language), "label"),
                *((item.label(key), "variant") for key in variants),
            ]
            candidates.append(
                (text(item.record, "sitelinks", language + "wiki", "title"), "sitelink")
            )
            candidates.append((item.label(fallback_language), "other_language"))
            expected.append(
                (
                    id_,
                    language,
                    *next(
                        (candidate for candidate in candidates if candidate[0]),
                        (None, "none"),
                    ),
                )
            )
    assert_rows(terms.label_fallbacks(spark, world.folder), expected)


def test_labelled_relationships(spark, world):
    def get_label(entities, id_):
        labels = [
            entities[id_].label(language)
            for language in ("en", "zh")
            if id_ in entities
        ]
        return next((label for label in labels if label is not None), None)

    items = world.latest_items
    properties = world.latest_properties
    expected = [
        (
            src,
            dest,
            prop,
            n,
            get_label(items, src),
            get_label(properties, prop),
            get_label(items, dest),
        )
        for (src, dest, prop), n in Counter(world.relationships).items()
    ]
    assert_rows(triples.labelled_relationships(spark, world.folder), expected)


def test_best_rank_relationships(spark, world):
    best_relationships = []
    for id_, item in world.latest_items.items():
        for statements in item.claims.values():
            preferred = [
                statement
                for statement in statements
                if get_path(statement, "rank") == "preferred"
            ]
            best = preferred or [
                statement
                for statement in statements
                if get_path(statement, "rank") != "deprecated"
            ]
            best_relationships += [
                ((id_, *parse_relationship(statement)), bool(preferred))
                for statement in best
                if parse_relationship(statement)
            ]
    expected = [
        (*triple, len(flags), any(flags))
        for triple, flags in group_by_key(best_relationships).items()
    ]
    assert_rows(triples.best_rank_relationships(spark, world.folder), expected)


def extract_typed_fields(value_type, value):
    def get_field(expected_type, *path):
        return text(value, *path) if value_type == expected_type else None

    def extract_match(pattern, raw_text, convert):
        match = re.search(pattern, raw_text or "")
        return match and convert(match[0])

    def get_number(*field_args):
        return extract_match(
            r"^[+-]?[\d.]+(e[+-]?\d+)?$", get_field(*field_args), float
        )

    time = get_field("time", "time")
    has_day_precision = (get_number("time", "precision") or 0) >= 11
    return (
        (
            get_field("string")
            if value_type == "string"
            else get_field("monolingualtext", "text")
        ),
        get_field("monolingualtext", "language"),
        get_number("quantity", "amount"),
        get_field("quantity", "unit"),
        extract_match(r"^[+-]?\d+(?=-)", time, int),
        extract_match(r"\d\d-\d\d(?=T)", time, str) if has_day_precision else None,
        get_number("coordinate", "latitude"),
        get_number("coordinate", "longitude"),
    )


def test_statement_values(spark, world):
    expected = []
    for item in world.items:
        for key, statements in item.claims.items():
            for index, statement in enumerate(statements):
                value = get_object(statement, "mainsnak", "datavalue")
                if text(value, "type") in values.VALUE_TYPES:
                    fields = (
                        item.id,
                        text(statement, "mainsnak", "property"),
                        text(statement, "rank"),
                        value["type"],
                    )
                    typed_fields = extract_typed_fields(
                        value["type"], value.get("value")
                    )
                    expected.append((item.line_no, key, index, *fields, *typed_fields))
    assert_rows(values.statement_values(spark, world.folder), expected)


def test_link_label_index(spark, world):
    wids_by_label = group_by_key(
        (normalize_search_term(label), world.graph.dictionary[target])
        for page in world.pages
        for target, label in zip(page.targets, page.labels, strict=True)
        if normalize_search_term(label) and world.graph.dictionary.get(target)
    )
    expected = []
    for name, wids in wids_by_label.items():
        top_wid, n = Counter(sorted(wids)).most_common(1)[0]
        expected.append((name, len(wids), len(set(wids)), top_wid, n / len(wids)))
    assert_rows(link_labels.link_label_index(spark, world.folder), expected)
