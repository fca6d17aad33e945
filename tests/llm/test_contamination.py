"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import contamination
from knotwork.llm.contamination import (
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from knotwork.llm.words import TokenizedTexts, build_translation_table
from knotwork.session import create_literal_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)


def make_benchmark(spark, items):
    return create_literal_table(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS shard"
    )


def expected_hits(texts, items, window=10):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    hits = {}
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (key, tokenize(item_text))
            for key, item_text in items
            if tokenize(item_text)
        ):
            size = min(window, len(item_words))
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + size]) in ngrams
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
        hits[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return hits


def collect_hits(documents, items, **options):
    hits = find_contamination(
        documents, make_benchmark(documents.sparkSession, items), **options
    )
    return collect_by_id(hits, "n_words", "n_hit", "item_ids")


@pytest.mark.parametrize("shard_bytes", [contamination.SHARD_BYTES, 100])
def test_random_texts_match_brute_force_across_shard_sizes(spark, shard_bytes):
    rng = random.Random(2)

    def make_text(max_words):
        words = (
            rng.choice("a A b é É 7 longerthaneight".split())
            for _ in range(rng.randint(2, max_words))
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_", "-"]) for word in words)

    texts = {doc_id: make_text(40) for doc_id in range(150)}
    items = [(i % 11, make_text(7)) for i in range(14)]
    documents = make_documents(spark, texts)
    expected = expected_hits(texts, items, 4)
    assert collect_hits(documents, items, window=4, shard_bytes=shard_bytes) == expected
    decontaminated = drop_contaminated(
        documents, make_benchmark(spark, items), 4, shard_bytes
    )
    assert collect_by_id(decontaminated, "text") == {
        doc_id: texts[doc_id] for doc_id, (_, n_hit, _) in expected.items() if not n_hit
    }


def test_handles_edge_case_documents_and_items(spark):
    passage = " ".join(EDGE_CASE_TEXTS[6].split()[-25:])
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "WORD!"),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "字字字"),
    ]
    documents = make_edge_case_documents(spark)
    assert collect_hits(documents, items) == expected_hits(EDGE_CASE_TEXTS, items)
    decontaminated = drop_contaminated(documents, make_benchmark(spark, items))
    assert decontaminated.dtypes == documents.dtypes
    assert collect_by_id(decontaminated, *CONFLICTING_COLUMNS) == dict.fromkeys(
        EDGE_CASE_TEXTS.keys() - {2, 3, 4, 5, 6}, tuple(CONFLICTING_COLUMNS)
    )


def test_removes_spans_and_ignores_overlaps_shorter_than_window(spark):
    item = random_text("item", 14)
    nine_word_prefix = " ".join(item.split()[:9])
    texts = [
        f"Él said: {item.upper()}. And więcej",
        nine_word_prefix,
        " ".join(item.split()[9:]),
        f"é {item}",
        None,
    ]
    decontaminated = remove_contaminated_spans(
        make_documents(spark, texts), make_benchmark(spark, [(1, item)])
    )
    assert collect_by_id(decontaminated, "text") == dict(
        enumerate(["Él said: And więcej", *texts[1:3], "é ", None])
    )


def test_handles_empty_inputs(spark):
    assert collect_hits(make_documents(spark, []), [(1, "word")]) == {}
    assert collect_hits(make_documents(spark, ["two words"]), []) == {0: (2, 0, [])}


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        contamination,
        "window_hashes",
        lambda words, size: np.zeros(len(words) - size + 1, np.uint64),
    )
    translation_table = build_translation_table(b" ")
    windows = WindowSet(
        TokenizedTexts([b"a b", b"c d"], translation_table),
        pa.array(["1", "2"]),
        np.array([0, 2]),
        2,
    )
    match_starts, window_indices = windows.find(
        TokenizedTexts([b"x c d a", b"b"], translation_table)
    )
    assert (match_starts.tolist(), windows.items.take(window_indices).to_pylist()) == (
        [1],
        [["2"]],
    )
