"""MinHash near-deduplication.

1. Compute a MinHash signature for every document and keep one representative of each set of identical texts.
2. Assign documents to the same LSH bucket if their signatures match on a whole band.
3. Compare signatures within each bucket. The connected components are clusters of candidate near-duplicates.
4. Verify edges within each candidate cluster on the full shingle sets. Only the candidates' texts are fetched.

Steps 3 and 4 both build edges as described in `linking` and `crowds`, then find connected components with `stars`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.corpus import document_texts, materialise, exclude_documents
from knotwork.llm.crowds import split_oversized_groups
from knotwork.llm.linking import TILE_ROWS, Groups, Similarity, partition_by_pivot
from knotwork.llm.shingles import MinHash
from knotwork.llm.stars import connected_components
from knotwork.llm.tasks import map_blocks
from knotwork.operators.keyed import lookup

DEFAULT_MINHASH = MinHash()


def _bucket_members(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `id`, `content` (the signature), `groups` and `centrality` for documents that share an LSH bucket.

    A group id is a hash of its member ids, so buckets with the same members in different bands form one group.
    Centrality is the sum of a document's bucket sizes, and is highest for the original of many variants.
    """
    band_bytes = 2 * minhash.band_rows
    bands = signatures.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    ).selectExpr(
        "id",
        f"xxhash64(band, substring(content, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("group")
    )
    memberships = (
        bands.join(materialise(buckets.filter("size > 1")), "bucket")
        .groupBy("id")
        .agg(F.collect_set("group").alias("groups"), F.sum("size").alias("centrality"))
    )
    return materialise(memberships.join(signatures, "id"))


def _cluster_members(
    members: DataFrame,
    similar: Similarity,
    texts: DataFrame,
    minhash: MinHash,
    tile_rows: int,
) -> DataFrame:
    groups = split_oversized_groups(
        Groups(partition_by_pivot(members, similar), tile_rows), texts, minhash
    )
    return connected_components(groups.links(similar))


def find_near_copies(
    documents: DataFrame, minhash: MinHash = DEFAULT_MINHASH, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster near-duplicate documents into the connected components of their similarity graph.

    Words are split on ASCII whitespace, with A-Z lower-cased. Returns one row per document: `doc_id`,
    `n_shingles`, `component_id` (the lowest id in its component) and `kept`. Bucket sizes are not capped, and
    `tile_rows` only controls the amount of work per task.

    A null text has no words, and a text without words matches nothing. Null and duplicate ids are handled as in
    `corpus.deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = document_texts(documents).selectExpr("doc_id AS id", "CAST(text AS binary)")
    sketches = materialise(
        map_blocks(
            texts,
            minhash.sketch,
            "id long, n_shingles long, digest binary, content binary",
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    originals = materialise(
        non_empty.groupBy("digest").agg(
            F.min("id").alias("original"), F.first("content").alias("content")
        )
    )

    members = _bucket_members(
        originals.selectExpr("original AS id", "content"), minhash
    )
    bucket_members = members.withColumn("group", F.explode("groups")).drop("groups")
    candidate_clusters = _cluster_members(
        bucket_members, minhash.may_be_similar, texts, minhash, tile_rows
    )

    candidates = materialise(
        candidate_clusters.toDF("id", "group")
        .join(members.select("id", "centrality"), "id")
        .join(texts, "id")
    )
    candidate_members = candidates.withColumnRenamed("text", "content")
    components = _cluster_members(
        candidate_members,
        minhash.are_similar,
        candidates.select("id", "text"),
        minhash,
        tile_rows,
    )

    with_originals = lookup(
        sketches.drop("content"), originals.drop("content"), "digest"
    )
    with_originals = with_originals.withColumn("original", F.coalesce("original", "id"))
    return (
        lookup(with_originals, components.toDF("original", "component"), "original")
        .selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(component, original) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_copies(
    documents: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep the document with the lowest id in each `find_near_copies` component, with all its columns."""
    return exclude_documents(
        documents, find_near_copies(documents, minhash).filter("NOT kept")
    )
