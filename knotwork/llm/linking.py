"""Build similarity edges within groups of any size, without materialising all pairs.

Every member is first compared with its group's pivot. Matching members form the core, which is connected through
the pivot, so a group of a million near-duplicates costs a million comparisons. Only non-core members still need
to be compared with the whole group. These comparisons run in tiles of bounded size, each of which returns a
spanning forest of its matches. The resulting edges give the same connected components as all similar pairs
within the groups would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import run_starts
from knotwork.llm.corpus import materialise, materialise_with_metrics
from knotwork.llm.tasks import map_blocks, map_groups
from knotwork.operators.keyed import lookup

TILE_ROWS = 256
_TILE_BYTES = 1 << 20

# Compares two sequences of contents pairwise and returns a boolean similarity matrix.
Similarity = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]


def _compare_with_pivots(similar: Similarity, block: pa.RecordBatch) -> Iterator[list]:
    block = block.sort_by("pivot")
    contents = block["content"].to_pylist()
    bounds = np.flatnonzero(run_starts(block["pivot"].to_numpy())).tolist()
    in_core = [
        similar([block["pivot_content"][start].as_py()], contents[start:end])[0]
        for start, end in pairwise([*bounds, len(block)])
    ]
    yield [
        block["group"],
        block["id"],
        block["content"],
        block["pivot"],
        np.concatenate(in_core),
    ]


def partition_by_pivot(members: DataFrame, similar: Similarity) -> DataFrame:
    """Classify each member as core or non-core by comparing it with its group's pivot, the most central member.

    Expects `group`, `id`, `content` and `centrality`. Returns a materialised DataFrame of `group`, `id`,
    `content`, `pivot` and `in_core`.
    """
    most_central = F.expr(
        "max_by(struct(id AS pivot, content AS pivot_content), struct(centrality, ~id)) AS central"
    )
    pivots = members.groupBy("group").agg(most_central).select("group", "central.*")
    with_pivots = lookup(members.drop("centrality"), pivots, "group")
    schema = "group long, id long, content binary, pivot long, in_core boolean"
    return materialise(
        map_blocks(
            with_pivots, partial(_compare_with_pivots, similar), schema, "content"
        )
    )


def _spanning_forest(similar: Similarity, tile: pa.RecordBatch) -> Iterator[list]:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    contents = tile["content"]
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    if not (len(left) and len(right)):
        return
    roots = np.arange(len(tile))
    matrix = similar(contents.take(left).to_pylist(), contents.take(right).to_pylist())
    for row, matches in zip(left, matrix, strict=True):
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[right[matches]]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    is_non_root = ids != ids[roots]
    yield [ids[is_non_root], ids[roots][is_non_root]]


class Groups:
    """The `members` returned by `partition_by_pivot`, with per-group block counts in `shapes`.

    Each group has `n_outer` blocks of non-core members and `n_core` blocks of core members. A block holds at most
    about `tile_rows` members.
    """

    def __init__(self, members: DataFrame, tile_rows: int = TILE_ROWS):
        self.members, self.tile_rows = members, tile_rows
        shapes = members.groupBy("group").agg(
            self._n_blocks("NOT in_core").alias("n_outer"),
            self._n_blocks("in_core AND id != pivot").alias("n_core"),
            F.expr("min(id) FILTER (WHERE in_core) AS first_in_core"),
        )
        self.shapes, metrics = materialise_with_metrics(
            shapes, most=F.expr("coalesce(max(n_outer), 0)")
        )
        self.most_outer_blocks = metrics["most"]

    def _n_blocks(self, predicate: str) -> Column:
        by_rows = f"count_if({predicate}) / {self.tile_rows}"
        by_bytes = f"sum(if({predicate}, length(content), 0)) / {_TILE_BYTES}"
        return F.expr(
            f"least(ceil(greatest({by_rows}, {by_bytes})), count_if({predicate}))"
        )

    def _tiles(self) -> DataFrame:
        """Pair every non-core block with every block in its group. Non-core blocks are numbered first."""
        block = "if(in_core, n_outer + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_outer)) AS block"
        partner = (
            "explode(sequence(0L, n_outer + if(in_core, 0, n_core) - 1)) AS partner"
        )
        return (
            self.members.filter("NOT id <=> pivot")
            .join(self.shapes.filter("n_outer > 0"), "group")
            .selectExpr("group", "id", "content", block, partner)
            .selectExpr(
                "*",
                "least(block, partner) AS left_block",
                "greatest(block, partner) AS right_block",
            )
        )

    def links(self, similar: Similarity) -> DataFrame:
        """Return edges (id pairs) with the same connected components as the members' similarity graph.

        The edges of each core and each spanning tree point to its lowest id, which saves a round of star contraction.
        """
        core_edges = (
            self.members.filter("in_core")
            .join(self.shapes, "group")
            .select("id", "first_in_core")
        )
        tile_keys = ["group", "left_block", "right_block"]
        return core_edges.union(
            map_groups(
                self._tiles(),
                tile_keys,
                partial(_spanning_forest, similar),
                "id long, root long",
            )
        )
