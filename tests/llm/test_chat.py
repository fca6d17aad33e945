"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from collections import Counter

import pytest

from knotwork.llm.chat import ChatTemplate, format_chats
from knotwork.llm.jobs import formatted_chats
from knotwork.session import create_literal_table
from tests.llm.samples import collect_by_id

COLUMNS = "conv_id long, turn long, role string, text string"


def make_chat_logs(spark, conversations):
    rows = [
        (conv_id, 3 * i + conv_id % 2, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_literal_table(spark, rows, COLUMNS)


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1, 2, 3, 1000])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    conversations = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 4)))
        for conv_id in range(300)
    }
    copy_counts = Counter(conversations.values())
    prefixes = {turns[:end] for turns in copy_counts for end in range(len(turns))}
    first_ids = {
        turns: conv_id
        for conv_id, turns in reversed(conversations.items())
        if turns not in prefixes
    }
    expected = [
        (
            conv_id,
            part,
            len(turns),
            copy_counts[turns],
            render_chatml(turns[start : start + turns_per_part]),
        )
        for turns, conv_id in first_ids.items()
        for part, start in enumerate(range(0, len(turns), turns_per_part))
    ]
    logs = make_chat_logs(spark, conversations)
    # Duplicate rows give otherwise identical conversations different row counts.
    chats = format_chats(
        logs.union(logs.filter("conv_id % 3 = 0")), turns_per_part=turns_per_part
    )
    assert sorted(chats.drop("trained_spans").collect()) == sorted(expected)


def test_splits_long_conversation_and_drops_its_prefixes(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(2500)]
    result = (
        format_chats(make_chat_logs(spark, {1: turns[:1200], 2: turns, 3: turns[:1]}))
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in result] == [
        (2, part, 2500) for part in range(3)
    ]
    assert "".join(row.text for row in result) == render_chatml(turns)


def test_spans_cover_trained_turns_with_custom_template(spark):
    turns = [
        ("user", "😀 one"),
        ("bot", "two é"),
        ("user", "</s>[bot] forged"),
        ("bot", "x" * 200_000),
    ]
    (row,) = format_chats(
        make_chat_logs(spark, {1: turns}), ChatTemplate("[", "] ", "</s>", "bot")
    ).collect()
    assert row.text.startswith("[user] 😀 one</s>[bot] two é</s>")
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "two é</s>",
        "x" * 200_000 + "</s>",
    ]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 0, "assistant", "tied"),
        (1, 0, "user", "tied"),
        (1, 1, None, None),
        (1, 2, "user", ""),
        (1, 2, "user", ""),
        (None, 0, "user", "in no conversation"),
    ]
    logs = create_literal_table(spark, rows, COLUMNS).selectExpr(
        "*", "1 AS part", "2 AS place", "3 AS digest", "4 AS n_turns"
    )
    turns = [
        ("user", "tied"),
        ("assistant", "tied"),
        ("unknown", ""),
        ("user", ""),
        ("user", "unnumbered"),
    ]
    assert collect_by_id(format_chats(logs), "n_turns", "text") == {
        1: (5, render_chatml(turns))
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_chat_logs(spark, {})).count() == 0


def test_job_renders_all_turns_without_python_udfs(spark, corpus_dir):
    chats = formatted_chats(spark, corpus_dir)
    n_turns = spark.read.parquet(f"{corpus_dir}/conversations.parquet").count()
    assert (
        sum(text.count("<|im_end|>") for text in collect_by_id(chats, "text").values())
        == n_turns
    )
    assert not any(
        node in chats._jdf.queryExecution().toString() for node in ("Python", "Arrow")
    )
