"""Exact top-N co-citation similarity between pages.

Generating all target pairs of a source is quadratic in its out-degree, so it is done only for low-degree sources,
where the cost is bounded. High-degree sources generate only the few candidate pairs that could reach the top N
through such sources alone. Their contribution to every pair's count is then computed with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.keyed import lookup, add_running_totals, get_top_n_per_key
from knotwork.operators.links import PageGraph
from knotwork.scratch import store
from knotwork.session import get_shuffle_partitions

# Minimum number of shared sources for two pages to be related.
MIN_SHARED_SOURCES = 2

# Maximum out-degree of a low-degree source. Shifts work between the two strategies without affecting the result.
LOW_DEGREE_THRESHOLD = 64


def _with_degree_stats(edges: DataFrame, narrow_links: int) -> DataFrame:
    """Return `src`, its out-degree `n_targets`, and a `target` struct that sorts by high-degree source count."""
    out_degrees = edges.groupBy("src").agg(F.expr("count(*) AS n_targets"))
    edges = store(lookup(edges, out_degrees, "src"))
    target_stats = edges.groupBy("dst").agg(
        F.expr(f"count_if(n_targets > {narrow_links}) AS n_wide"),
        F.expr("count(*) AS n_sources"),
    )
    enriched = lookup(
        edges, target_stats.filter(f"n_sources >= {MIN_SHARED_SOURCES}"), "dst", "inner"
    )
    return store(
        enriched.selectExpr(
            "src", "n_targets", "struct(n_wide, n_sources, dst AS wid) AS target"
        )
    )


def _low_degree_pairs(low_degree: DataFrame) -> DataFrame:
    """Return target pairs with `a` < `b`, one row per shared low-degree source."""
    return (
        low_degree.repartition(get_shuffle_partitions(low_degree.sparkSession), "src")
        .groupBy("src")
        .agg(F.expr("sort_array(collect_list(target)) AS targets"))
        .selectExpr("targets", "posexplode(targets) AS (position, b)")
        .selectExpr("explode(slice(targets, 1, position)) AS a", "b", "1 AS n_shared")
    )


def _high_degree_candidate_pairs(
    high_degree: DataFrame, limit: int, narrow_links: int
) -> DataFrame:
    """Return candidates `a` < `b`, including every top-N pair that shares no low-degree source.

    Such a pair is generated at its lowest-degree shared source, so its other shared sources have higher degrees.
    Among that source's targets with the same higher-degree sources, those with the lowest in-degree are the
    most similar to any other target, so `limit` + 1 representatives suffice. The highest-degree sources have
    few such groups, so their cost is linear rather than quadratic in their out-degree.
    """
    # Two running sums of hashes form a 128-bit fingerprint of the target's sources up to the current row.
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), "src").cast("decimal(20)")
        for seed in (1, 2)
    }
    degree_desc = [F.desc("n_targets"), "src"]
    ranked = add_running_totals(
        high_degree.withColumn("wid", F.col("target.wid")),
        "wid",
        degree_desc,
        depth=F.lit(1),
        **hashes,
    )
    ranked = store(ranked.filter(f"depth >= {MIN_SHARED_SOURCES}"))
    representatives = get_top_n_per_key(
        ranked, ["src", *hashes], ["target.n_sources", "wid"], limit + 1
    )

    n_salts = f"ceil(n_targets / {narrow_links})"
    n_partitions = get_shuffle_partitions(high_degree.sparkSession)
    salted = ranked.selectExpr(
        "src", f"pmod(xxhash64(wid), {n_salts}) AS slice", "target AS a"
    )
    replicated = representatives.selectExpr(
        "src", f"explode(sequence(0, {n_salts} - 1)) AS slice", "target AS b"
    )
    candidates = salted.repartition(n_partitions, "src", "slice").join(
        replicated.repartition(n_partitions, "src", "slice"), ["src", "slice"]
    )
    return candidates.filter("a.wid != b.wid").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "0 AS n_shared"
    )


def most_cocited(
    edges: DataFrame, limit: int = 5, narrow_links: int = LOW_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each target's top `limit` matches by Jaccard similarity of their sources. Edges must be distinct."""
    enriched = _with_degree_stats(edges, narrow_links)
    low_degree = enriched.filter(f"n_targets <= {narrow_links}")
    high_degree = enriched.filter(f"n_targets > {narrow_links}")
    pair_keys = ["wid", "related_wid", "n_sources"]
    pairs = store(
        _low_degree_pairs(low_degree)
        .union(_high_degree_candidate_pairs(high_degree, limit, narrow_links))
        .selectExpr(
            "a.wid",
            "b.wid AS related_wid",
            "a.n_sources + b.n_sources AS n_sources",
            "a.n_wide",
            "n_shared",
        )
        .groupBy(*pair_keys, "n_wide")
        .agg(F.expr("sum(n_shared) AS n_shared"))
        .filter(f"n_shared + n_wide >= {MIN_SHARED_SOURCES}")
    )
    # Join on `wid`, the side with fewer high-degree sources, to avoid expanding a hub's sources for each of its pairs.
    high_degree_edges = high_degree.select("src", "target.wid")
    candidate_sources = lookup(
        pairs.filter("n_wide > 0"), high_degree_edges, "wid", "inner"
    )
    shared_sources = lookup(
        candidate_sources,
        high_degree_edges.toDF("src", "related_wid"),
        ["src", "related_wid"],
        "semi",
    )
    related = (
        pairs.select(*pair_keys, "n_shared")
        .union(shared_sources.selectExpr(*pair_keys, "1"))
        .groupBy(*pair_keys)
        .agg(F.expr("sum(n_shared) AS n_shared"))
        .filter(f"n_shared >= {MIN_SHARED_SOURCES}")
        .selectExpr(
            "stack(2, wid, related_wid, related_wid, wid) AS (wid, related_wid)",
            "n_shared",
            "n_shared / (n_sources - n_shared) AS similarity",
        )
    )
    top_related = get_top_n_per_key(
        related, "wid", [F.desc("similarity"), "related_wid"], limit
    )
    return top_related.select("wid", "place", "related_wid", "n_shared", "similarity")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar pages for each page, by co-citation."""
    return most_cocited(PageGraph.read(spark, data_dir).simple_edges)
