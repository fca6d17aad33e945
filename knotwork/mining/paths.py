"""Count two-hop paths by property pair.

The number of paths through a hub is its in-degree times its out-degree, so paths are counted without enumeration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.triangles import list_triangles
from knotwork.mining.properties import count_inverse_edges, get_distinct_edges
from knotwork.operators.claims import read_relationships
from knotwork.operators.keyed import lookup
from knotwork.operators.links import to_undirected_edges
from knotwork.scratch import store

PROPERTY_PAIR_COLUMNS = ["first_property", "second_property"]


def _count_walks(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Count walks a -> b -> c as `n_walks`, including c = a, by summing in-degree times out-degree over b."""
    in_degrees = first_hop.groupBy("b", "first_property").agg(
        F.expr("count(*) AS n_in")
    )
    out_degrees = second_hop.groupBy("b", "second_property").agg(
        F.expr("count(*) AS n_out")
    )
    return (
        lookup(in_degrees, out_degrees, "b", "inner")
        .groupBy(*PROPERTY_PAIR_COLUMNS)
        .agg(F.expr("sum(n_in * n_out) AS n_walks"))
    )


def _count_start_vertices(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Count distinct start vertices as `n_starts`. The min and max c per (b, property) suffice to find any c != a."""
    dest_ranges = second_hop.groupBy("b", "second_property").agg(
        F.expr("min(c) AS lowest"), F.expr("max(c) AS highest")
    )
    starts = lookup(first_hop, dest_ranges, "b", "inner").filter(
        "lowest != a OR highest != a"
    )
    return starts.groupBy(*PROPERTY_PAIR_COLUMNS).agg(
        F.expr("count(DISTINCT a) AS n_starts")
    )


def _count_closed_paths(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Count paths with a direct edge a -> c as `n_closed`. Each is one of a triangle's six vertex permutations."""
    direct_edges = store(first_hop.selectExpr("a", "b AS c").distinct())
    permutations = (
        "stack(6, u, v, w, u, w, v, v, u, w, v, w, u, w, u, v, w, v, u) AS (a, b, c)"
    )
    paths = list_triangles(
        to_undirected_edges(direct_edges.toDF("src", "dst"))
    ).selectExpr(permutations)
    for edges, join_keys in (
        (direct_edges, ["a", "c"]),
        (first_hop, ["a", "b"]),
        (second_hop, ["b", "c"]),
    ):
        paths = lookup(paths, edges, join_keys, "inner")
    return paths.groupBy(*PROPERTY_PAIR_COLUMNS).agg(F.expr("count(*) AS n_closed"))


def count_paths(relationships: DataFrame) -> DataFrame:
    """Count paths with distinct endpoints, those closed by a direct edge, and start vertices per property pair."""
    edges = get_distinct_edges(relationships)
    first_hop = edges.toDF("a", "b", "first_property")
    second_hop = edges.toDF("b", "c", "second_property")
    return (
        _count_start_vertices(first_hop, second_hop)
        .join(_count_walks(first_hop, second_hop), PROPERTY_PAIR_COLUMNS)
        .join(
            count_inverse_edges(edges).toDF(*PROPERTY_PAIR_COLUMNS, "n_returns"),
            PROPERTY_PAIR_COLUMNS,
            "left",
        )
        .join(_count_closed_paths(first_hop, second_hop), PROPERTY_PAIR_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *PROPERTY_PAIR_COLUMNS,
            "n_walks - n_returns AS n_paths",
            "n_closed",
            "n_starts",
        )
    )


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-hop paths per property pair, and how many are closed by a direct edge, to mine inference rules."""
    return count_paths(read_relationships(spark, data_dir))
