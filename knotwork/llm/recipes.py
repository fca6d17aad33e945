"""Exact deduplication by content-defined chunking, using only DataFrame operations.

Texts are split at content-defined boundaries. Each distinct chunk gets an identifier that is checked for hash
collisions, and each document is represented by its recipe: the ordered list of its chunk identifiers. Documents
are duplicates if their recipes are equal. Text is shuffled once, as distinct chunks for the collision check; all
later steps shuffle only identifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.documents import optimiser_barrier
from knotwork.llm.corpus import document_texts, materialise
from knotwork.operators.keyed import lookup

# A segment ends at the next full stop or newline, or after about 512 characters.
_SEGMENT = r"(?s)[^.\n]{0,512}+.?"
SEGMENTS_PER_CHUNK = 16


def fold_case(text_col: str) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses `lower`, which gives the same result many times faster."""
    is_ascii = F.length(text_col) == F.octet_length(text_col)
    return F.when(is_ascii, F.lower(text_col)).otherwise(
        F.translate(text_col, ascii_uppercase, ascii_lowercase)
    )


def split_into_chunks(
    texts: DataFrame, segments_per_chunk: int = SEGMENTS_PER_CHUNK
) -> DataFrame:
    """Case-fold and split texts into rows of `doc_id`, `place` and `chunk`. An empty text gives one empty chunk.

    A chunk ends after a segment whose hash is divisible by `segments_per_chunk`, so an edit changes only the
    chunks around it.
    """
    segments = optimiser_barrier(
        F.regexp_extract_all(fold_case("text"), F.lit(_SEGMENT), 0)
    )
    is_boundary = f"i IN (0, size(segments)) OR pmod(xxhash64(get(segments, i - 1)), {segments_per_chunk}) = 0"
    chunk = "array_join(transform(sequence(bounds[i - 1], bounds[i] - 1), j -> segments[j]), '')"
    return (
        texts.select("doc_id", segments.alias("segments"))
        .select(
            "*",
            optimiser_barrier(
                F.expr(f"filter(sequence(0, size(segments)), i -> {is_boundary})")
            ).alias("bounds"),
        )
        .selectExpr(
            "doc_id",
            f"posexplode(transform(sequence(1, size(bounds) - 1), i -> {chunk})) AS (place, chunk)",
        )
    )


def _number_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign a `variant` number to distinct chunks that share a fingerprint. Variant 0 is the default and is omitted."""
    return (
        chunks.groupBy("fingerprint")
        .agg(F.sort_array(F.collect_set("chunk")).alias("chunks"))
        .filter("size(chunks) > 1")
        .select("fingerprint", F.posexplode("chunks").alias("variant", "chunk"))
        .filter("variant > 0")
    )


def find_exact_duplicates(
    documents: DataFrame,
    segments_per_chunk: int = SEGMENTS_PER_CHUNK,
    fingerprint: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: `doc_id`, `keep_id` (the largest id in its group), `group_size` and `kept`.
    The result does not depend on `fingerprint`, since hash collisions are resolved by comparing chunk text.

    Null and empty texts form one group. Null and duplicate ids are handled as in `corpus.deduplicate_by_id`,
    other columns are ignored, and empty input returns no rows.
    """
    chunks = split_into_chunks(
        document_texts(documents), segments_per_chunk
    ).withColumn("fingerprint", fingerprint("chunk"))
    recipe_entry = F.expr("struct(place, fingerprint, coalesce(variant, 0) AS variant)")
    recipes = materialise(
        chunks.join(
            materialise(_number_hash_collisions(chunks)),
            ["fingerprint", "chunk"],
            "left",
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(recipe_entry)).alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        lookup(recipes, groups.filter("group_size > 1"), "recipe")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .withColumn("kept", F.expr("doc_id = keep_id"))
    )
