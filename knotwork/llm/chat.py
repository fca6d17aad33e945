"""Chat formatting: deduplicate conversation snapshots and render the remaining ones with a chat template.

A chat service logs a new snapshot each time a conversation grows, so many logged conversations are only a
prefix of a longer one. Everything here is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.corpus import hint_shuffle_hash, materialise
from knotwork.operators.keyed import lookup, add_running_totals
from knotwork.session import configure

TURNS_PER_PART = 1000
_ORDER_COLUMNS = ["unnumbered", "turn", "precedence", "digest"]
_HASH_COLUMNS = ["hash_a", "hash_b"]
_MODULUS = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around the role and the text of a turn. The defaults are the public ChatML format."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.before_text))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))


CHATML = ChatTemplate()


def _normalise_turns(conversations: DataFrame) -> DataFrame:
    """Drop turns without a `conv_id`, fill the other nulls with defaults, and add `_ORDER_COLUMNS`."""
    filled = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return filled.selectExpr(
        "*",
        "CASE role WHEN 'system' THEN 0 WHEN 'user' THEN 1 ELSE 2 END AS precedence",
        "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest",
    )


def _rank_long_conversation_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign a 1-based rank (`place`) and a `part` to each distinct turn of conversations that may exceed one part."""
    long_conv_ids = materialise(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    turn_keys = lookup(
        turns.select("conv_id", *_ORDER_COLUMNS), long_conv_ids, "conv_id", "inner"
    ).distinct()
    ranked_turns = add_running_totals(
        materialise(turn_keys), "conv_id", _ORDER_COLUMNS, place=F.lit(1)
    )
    return materialise(
        ranked_turns.selectExpr(
            "*", f"CAST((place - 1) DIV {turns_per_part} AS int) AS part"
        )
    )


def _parts(turns: DataFrame, turn_ranks: DataFrame, *payload_columns: str) -> DataFrame:
    """Collect the distinct `turns` per `conv_id` and `part` into a sorted array, bounded in size by `turn_ranks`."""
    return (
        turns.select("conv_id", *_ORDER_COLUMNS, *payload_columns)
        .join(turn_ranks, ["conv_id", *_ORDER_COLUMNS], "left")
        .groupBy("conv_id", F.expr("coalesce(part, 0) AS part"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*_ORDER_COLUMNS, *payload_columns))
            ).alias("turns")
        )
    )


def _prefix_hashes(
    turns: DataFrame, turn_ranks: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return each distinct turn's `place` and 126-bit prefix hashes, exclusive (`before`) and inclusive (`through`).

    The rolling hash is additive, so each part can run in its own task, starting from the sum of the preceding parts.
    """
    terms = {
        name: F.xxhash64(F.lit(name), "place", "digest").cast("decimal(20,0)")
        for name in _HASH_COLUMNS
    }
    previous_part_sums = turn_ranks.groupBy("conv_id", F.expr("part + 1 AS part")).agg(
        *(F.sum(term).alias(f"{name}_of_part") for name, term in terms.items())
    )
    part_offsets = add_running_totals(
        previous_part_sums,
        "conv_id",
        ["part"],
        **{name: F.col(f"{name}_of_part") for name in _HASH_COLUMNS},
    )
    ranked_turns = (
        _parts(turns, turn_ranks)
        .join(part_offsets, ["conv_id", "part"], "left")
        .selectExpr(
            "conv_id",
            "part",
            *_HASH_COLUMNS,
            "posexplode(turns.digest) AS (index, digest)",
        )
        .selectExpr("*", f"bigint(part) * {turns_per_part} + index + 1 AS place")
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = ranked_turns.withColumns(
        {
            name: F.sum(terms[name]).over(running_window) + F.zeroifnull(name)
            for name in _HASH_COLUMNS
        }
    )

    def to_hash(sums: dict[str, Column]) -> Column:
        return F.struct(
            *(
                F.pmod(total, F.lit(_MODULUS)).cast("long").alias(name)
                for name, total in sums.items()
            )
        )

    exclusive = {name: F.col(name) - terms[name] for name in _HASH_COLUMNS}
    inclusive = {name: F.col(name) for name in _HASH_COLUMNS}
    return prefix_sums.select(
        "conv_id",
        "place",
        to_hash(exclusive).alias("before"),
        to_hash(inclusive).alias("through"),
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Returns the lowest `conv_id` of each group of duplicates, with `n_turns` and `n_copies`.
    """
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        F.max("place").alias("n_turns"),
        *(F.max_by(f"through.{name}", "place").alias(name) for name in _HASH_COLUMNS),
    )
    proper_prefixes = prefixes.filter("place > 1").select("before.*").distinct()
    return (
        conversation_hashes.groupBy("n_turns", *_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, _HASH_COLUMNS, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _trained_spans(turns_column: str, template: ChatTemplate) -> Column:
    def accumulate_turn(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(template.head(turn))
        end = start + F.length(template.body(turn))
        extended_spans = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            state["spans"]
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial_state = F.expr(
        "named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return F.aggregate(
        turns_column, initial_state, accumulate_turn, lambda state: state["spans"]
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations (`conv_id`, `turn`, `role`, `text`) that are not a prefix of a longer one.

    Returns `conv_id`, `part`, `n_turns` of the whole conversation, `n_copies`, `text`, and `trained_spans`: the
    code point ranges of the trained role's texts, including their closing delimiters. Among duplicates, the lowest
    `conv_id` is kept. A long conversation is split into consecutive parts 0, 1, ... of `turns_per_part` turns.

    Conversations are compared by their roles and texts in order; turn numbers only determine that order. Turns
    without a number sort last. Ties are broken by role (system, user, others), then by content digest. Duplicate
    rows count once. A null role becomes "unknown", a null text becomes empty, and rows without `conv_id` are
    dropped. Other columns are ignored, and empty input produces no rows.
    """
    configure(conversations.sparkSession)
    turns = _normalise_turns(conversations)
    turn_ranks = _rank_long_conversation_turns(turns, turns_per_part)
    # Deduplicate on digests and materialise first, so those shuffle files are freed before the texts are shuffled.
    selected_parts = materialise(
        _maximal_conversations(_prefix_hashes(turns, turn_ranks, turns_per_part))
    ).selectExpr(
        "*",
        f"explode(sequence(0, CAST((n_turns - 1) DIV {turns_per_part} AS int))) AS part",
    )
    rendered = F.transform(
        "turns", lambda turn: F.concat(template.head(turn), template.body(turn))
    )
    parts = _parts(turns, turn_ranks, "role", "text")
    return parts.join(hint_shuffle_hash(selected_parts), ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.array_join(rendered, "").alias("text"),
        _trained_spans("turns", template).alias("trained_spans"),
    )
