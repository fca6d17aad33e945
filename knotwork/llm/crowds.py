"""Split oversized candidate groups whose documents share a common passage but fall below the similarity threshold.

Documents that share a rare shingle are placed in a small group for that shingle. All other pairs overlap only in
common shingles, which puts an upper bound (`reach`) on the size of any document they can match. A document is
pruned from an oversized group if this bound rules out every other member, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.corpus import materialise
from knotwork.llm.linking import Groups
from knotwork.llm.shingles import MinHash
from knotwork.llm.tasks import map_blocks
from knotwork.operators.keyed import lookup

# Tiling replicates each member once per outer block. Above this many blocks, shuffling its shingles moves fewer bytes.
CROWDED_BLOCKS = 8
# A shingle is rare if its document frequency is at most this fraction of the rows on one side of a tile.
_RARE_SHARE = 1 / 8


def _list_shingles(minhash: MinHash, block: pa.RecordBatch) -> Iterator[list]:
    sets = minhash.hashed_shingles(block["text"].to_pylist())
    yield [
        np.repeat(block["id"].to_numpy(), [len(shingles) for shingles in sets]),
        np.concatenate(sets).view(np.int64),
    ]


def _shingle_profiles(
    texts: DataFrame, minhash: MinHash, max_doc_frequency: float
) -> DataFrame:
    """Compute each document's `groups` of shared rare shingles, its `size`, and the size bounds for a match.

    `reach` is the bound from common shingles only; `full_reach` also includes shared rare shingles. Like `size`,
    both are shingle counts scaled by `minhash.percent` to keep them integers.
    """
    shingles = materialise(
        map_blocks(texts, partial(_list_shingles, minhash), "id long, shingle long")
    )
    rare_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("id", F.lit("rare"))).alias("group"),
        )
        .filter(F.col("holders") <= max_doc_frequency)
    )
    return (
        lookup(shingles, rare_shingles, "shingle")
        .groupBy("id")
        .agg(
            F.expr("collect_set(if(holders > 1, group, NULL)) AS groups"),
            F.expr(f"{minhash.percent} * count(*) AS size"),
            F.expr(
                f"100 * count(*) - {100 + minhash.percent} * count(holders) AS reach"
            ),
            F.expr(
                f"100 * count(*) - {100 + minhash.percent} * count_if(holders = 1) AS full_reach"
            ),
        )
    )


def split_oversized_groups(
    groups: Groups, texts: DataFrame, minhash: MinHash
) -> Groups:
    """Prune any oversized groups and regroup their members by shared rare shingles."""
    if groups.most_outer_blocks <= CROWDED_BLOCKS:
        return groups
    assignments = groups.members
    oversized_groups = groups.shapes.filter(F.col("n_outer") > CROWDED_BLOCKS)
    # Skip pivots, which have already been compared with every member of their group.
    candidates = assignments.join(oversized_groups, "group", "left_semi").filter(
        "id != pivot"
    )
    candidate_texts = texts.join(
        materialise(candidates.select("id").distinct()), "id", "left_semi"
    )
    candidates = materialise(
        candidates.join(
            _shingle_profiles(
                candidate_texts, minhash, max(2, _RARE_SHARE * groups.tile_rows)
            ),
            "id",
        )
    )
    bounds = materialise(
        candidates.groupBy("group").agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
    )
    min_match_size = f"greatest(least_size, size * {minhash.percent} DIV 100)"
    eligible = candidates.join(bounds, "group").filter(
        f"full_reach >= {min_match_size}"
    )
    retained = eligible.filter(
        f"NOT in_core AND reach >= {min_match_size} AND size <= most_reach"
    )
    regrouped = eligible.filter("size(groups) > 0").dropDuplicates(["id"])
    regrouped = regrouped.selectExpr(
        "explode(groups)", "id", "content", "NULL", "false"
    )
    unaffected = (
        assignments.filter("NOT in_core")
        .join(oversized_groups, "group", "left_anti")
        .select(*assignments.columns)
    )
    members = (
        assignments.filter("in_core")
        .union(unaffected)
        .union(retained.select(*assignments.columns))
        .union(regrouped)
    )
    return Groups(materialise(members), groups.tile_rows)
