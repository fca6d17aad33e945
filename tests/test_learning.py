"""Tests for the models' output rows and their performance on held-out data."""

import json
import math
from collections import Counter
from copy import deepcopy
from random import Random
from statistics import fmean

import numpy as np
import pytest

from knotwork.learning import classes, completion, link_properties, weights
from knotwork.operators.claims import facts
from tests.compare import collect_rows
from tests.conftest import DATASETS
from tests.model import parse_relationship, group_by_key
from tests.samples import write_dataset


@pytest.fixture(params=sorted({*DATASETS, "sf0.01"}))
def world(request, open_world):
    """Provide the default datasets plus one large enough for meaningful held-out metrics."""
    return open_world(request.param)


def is_held_out(id_):
    return id_.endswith(("0", "5"))


def sort_by_frequency(values):
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def check_classifier(rows, ground_truth, unlabeled_role, n_labels):
    """Validate classifier output and, given enough held-out rows, compare it with a majority-class baseline.

    `ground_truth` maps each key to its label, or None if unlabeled. The key's first element determines the split.
    """
    train_labels = [
        value
        for key, value in ground_truth.items()
        if value is not None and not is_held_out(key[0])
    ]
    top_labels = sort_by_frequency(train_labels)[:n_labels]

    def bucket_label(value):
        return value if value is None or value in top_labels else "other"

    expected = [
        (*key, unlabeled_role if value is None else "held_out", bucket_label(value))
        for key, value in ground_truth.items()
        if value is None or is_held_out(key[0])
    ]
    assert Counter(row[:-2] for row in rows) == Counter(expected)
    assert all(
        predicted in (*top_labels, "other") and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )
    held_out = [
        (actual, predicted) for *_, actual, predicted, _ in rows if actual is not None
    ]
    if len(held_out) >= 200:
        majority_label = sort_by_frequency(map(bucket_label, train_labels))[0]
        n_errors = sum(actual != predicted for actual, predicted in held_out)
        assert n_errors <= 0.7 * sum(actual != majority_label for actual, _ in held_out)


def test_item_class_prediction(spark, world):
    item_classes = group_by_key(world.related_by("P1"))
    ground_truth = {
        (id_,): min(item_classes[id_], default=None)
        for id_ in world.latest_items
        if len(item_classes[id_]) <= 1
    }
    check_classifier(
        collect_rows(classes.item_class_prediction(spark, world.folder)),
        ground_truth,
        "unclassed",
        10,
    )


def test_link_property_prediction(spark, world):
    properties_by_link = {
        pair: world.pair_properties.get(pair, []) for pair in world.item_links
    }
    ground_truth = {
        pair: min(props, default=None)
        for pair, props in properties_by_link.items()
        if len(props) <= 1
    }
    check_classifier(
        collect_rows(link_properties.link_property_prediction(spark, world.folder)),
        ground_truth,
        "unexplained",
        20,
    )


def test_item_weight_estimate(spark, world):
    known_weights = {
        id_: weight for id_, (_, _, weight) in world.weighted_items.items()
    }
    rows = sorted(collect_rows(weights.item_weight_estimate(spark, world.folder)))
    expected_ids = sorted(
        id_
        for id_ in world.latest_items
        if id_ not in known_weights or is_held_out(id_)
    )
    assert [row[:3] for row in rows] == [
        (
            id_,
            "held_out" if id_ in known_weights else "unweighted",
            pytest.approx(known_weights.get(id_)),
        )
        for id_ in expected_ids
    ]
    assert all(0 < estimate < math.inf for *_, estimate in rows)
    held_out = [
        (math.log(actual), math.log(estimate))
        for _, _, actual, estimate in rows
        if actual
    ]
    if len(held_out) >= 200:
        baseline = fmean(
            math.log(weight)
            for id_, weight in known_weights.items()
            if not is_held_out(id_)
        )
        squared_error = sum((actual - estimate) ** 2 for actual, estimate in held_out)
        assert (
            math.sqrt(
                squared_error / sum((actual - baseline) ** 2 for actual, _ in held_out)
            )
            <= 0.95
        )


def test_relationship_completion(spark, world):
    held_out = {
        triple for triple in world.relationships if triple[0][-1:] == triple[1][-1:]
    }
    known = set(world.relationships) - held_out
    vertices = {vertex for triple in known for vertex in triple[:2]}
    queries = {(src, prop) for src, _, prop in held_out}
    rows = sorted(collect_rows(completion.relationship_completion(spark, world.folder)))
    proposed = {(src, dest, prop) for src, prop, _, dest, _ in rows}
    assert len(proposed) == len(rows) and not proposed & known
    for query, predictions in group_by_key((row[:2], row[2:]) for row in rows).items():
        ranks, dests, scores = map(list, zip(*predictions, strict=True))
        assert query in queries and set(dests) <= vertices
        assert ranks == list(range(1, 11))[: len(ranks)]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    if len(held_out) >= 500:
        ranked_targets = {
            prop: sort_by_frequency(dests)
            for prop, dests in group_by_key((p, dest) for _, dest, p in known).items()
        }
        baseline = set()
        for src, prop in queries:
            candidates = (
                triple
                for dest in ranked_targets.get(prop, [])
                if (triple := (src, dest, prop)) not in known
            )
            baseline.update(
                triple for _, triple in zip(range(10), candidates, strict=False)
            )
        assert len(proposed & held_out) >= 1.05 * len(baseline & held_out)


def compute_accuracy(rows):
    return fmean(
        actual == predicted for *_, actual, predicted, _ in rows if actual is not None
    )


def transform_statements(world, folder, mutate):
    """Write a copy of the dumps with `mutate(id, dest, property, mainsnak)` applied to every relationship."""
    entities = deepcopy(world.entities)
    for entity in entities:
        for statement in (
            stmt
            for statements in entity.claims.values()
            for stmt in statements
            if parse_relationship(stmt)
        ):
            mutate(
                entity.id or "00", *parse_relationship(statement), statement["mainsnak"]
            )
    dumps = {"page_dump": [line for _, line in world.lines("page_dump")]}
    return write_dataset(
        folder, **dumps, entity_dump=[json.dumps(entity.record) for entity in entities]
    )


def assert_same_predictions(first, second):
    first, second = (
        sorted(collect_rows(df), key=lambda row: row[:-4]) for df in (first, second)
    )
    assert [row[-3] for row in first] != [row[-3] for row in second]
    assert [row[-2] for row in first] == [row[-2] for row in second]
    assert [row[-1] for row in first] == pytest.approx([row[-1] for row in second])


def test_held_out_classes_do_not_leak_into_predictions(spark, open_world, tmp_path):
    def change_class(id_, dest, prop, snak):
        if prop == "P1" and is_held_out(id_):
            snak["datavalue"]["value"]["numeric-id"] = int(dest[1:]) + 1

    world = open_world("sf0.001")
    modified = transform_statements(world, tmp_path, change_class)
    assert_same_predictions(
        *(classes.item_class_prediction(spark, w.folder) for w in (world, modified))
    )


def test_held_out_properties_do_not_leak_into_predictions(spark, open_world, tmp_path):
    def change_property(id_, dest, _, snak):
        if (
            is_held_out(id_)
            and (id_, dest) in world.item_links
            and len(world.pair_properties[id_, dest]) == 1
        ):
            snak["property"] = "P1"

    world = open_world("sf0.001")
    modified = transform_statements(world, tmp_path, change_property)
    assert_same_predictions(
        *(
            link_properties.link_property_prediction(spark, w.folder)
            for w in (world, modified)
        )
    )
