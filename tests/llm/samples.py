"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

from knotwork.session import create_literal_table

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row count host line lines places spans start end kept group content piece length language chunk".split()

_SYLLABLES = {
    "en": "th he in er an re on at ing ed sh wh ly".split(),
    "de": "sch ein ung keit ö ü ä ß zu ach pf tz lich".split(),
    "fr": "eau oi é è ç aux euxque elle ier ê vi pa".split(),
}


def random_words(seed, count, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(seed, count, language="en"):
    return " ".join(random_words(seed, count, language))


def make_documents(spark, texts, source="site"):
    """Build a documents DataFrame from a list of texts or a mapping from ID to text."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return create_literal_table(spark, rows, DOCUMENT_COLUMNS)


# Expected text per document ID once the rows of `make_edge_case_documents` are deduplicated.
EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\n\r\n ",
    2: "Word",
    3: "wORD",
    4: "Ünïcode 字字字 😀 \x00 nul and İ K signs",
    5: "ünïcode 字字字 😀 \x00 nul and i̇ k signs",
    6: random_text("long", 60_000),
    7: "a" * 70_000,
    8: random_text("repeated row", 40),
    9: "the greater of two texts with one id",
    10: None,
    2**62: random_text("repeated row", 40),
}


def make_edge_case_documents(spark):
    """Build documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id != 10
    ]
    rows += [
        rows[9],
        (9, "a lesser text", "en", "site", 13),
        (10, *[None] * 4),
        (None, "no id", "en", "site", 5),
    ]
    schema = ", ".join(
        [DOCUMENT_COLUMNS, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_literal_table(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return (
        values_by_id
        if len(columns) > 1
        else {key: value for key, (value,) in values_by_id.items()}
    )
