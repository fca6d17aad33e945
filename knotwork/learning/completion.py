"""Predict the targets of missing relationships.

For a source and a property, the candidates are the items that its page links to, the items with a reverse
relationship to it, and the property's most frequent targets. A candidate's score is the hit rate, over the
known relationships, of candidates with the same property and feature values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.audits.links import links_between_items, placed_items
from knotwork.learning.evaluation import write_report
from knotwork.operators.claims import TRIPLE_COLUMNS, facts
from knotwork.operators.items import ItemGraph, read_graphs
from knotwork.operators.keyed import lookup, add_running_totals, get_top_n_per_key
from knotwork.operators.links import PageGraph
from knotwork.scratch import new_folder, store

N_PROPOSALS = 10

QUERY_KEYS = ["src", "property"]
FEATURES = ["property", "is_linked", "is_answered", "popularity"]
_PAIR_FLAGS = ("is_linked", "is_answered", "is_known")

# Smooth each hit rate by adding this many incorrect candidates to its denominator.
PRIOR_MISSES = 10


def rank_targets(known_triples: DataFrame) -> DataFrame:
    """Return `n_uses` and a 1-based `rank` for each `dest` of each `property`, most frequent first."""
    usage_counts = store(
        known_triples.groupBy("property", "dest").agg(F.expr("count(*) AS n_uses"))
    )
    return store(
        add_running_totals(
            usage_counts, "property", [F.desc("n_uses"), "dest"], rank=F.lit(1)
        )
    )


def _popular_candidates(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return enough top-ranked targets per query to leave `N_PROPOSALS` after excluding its `n_known` targets."""
    ranks = queries.selectExpr(
        "*", f"explode(sequence(1L, n_known + {N_PROPOSALS})) AS rank"
    )
    max_ranks = queries.groupBy("property").agg(
        F.expr(f"max(n_known) + {N_PROPOSALS} AS last_rank")
    )
    top_targets = (
        lookup(targets, store(max_ranks), "property", "inner")
        .filter("rank <= last_rank")
        .drop("last_rank")
    )
    return lookup(ranks, store(top_targets), ["property", "rank"], "inner")


def _source_candidates(
    queries: DataFrame, known_triples: DataFrame, links: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return candidates connected to their source by a page link, reverse relationship or known relationship.

    `is_common` flags those that are also popular candidates.
    """
    endpoints = known_triples.selectExpr("explode(array(src, dest)) AS dest").distinct()
    pairs = (
        lookup(links, endpoints, "dest", "semi")
        .selectExpr("src", "dest", "true AS by_link", "string(NULL) AS property")
        .union(known_triples.selectExpr("dest", "src", "false", "NULL"))
        .union(known_triples.selectExpr("src", "dest", "NULL", "property"))
        .groupBy("src", "dest")
        .agg(
            F.expr("any(by_link <=> true) AS is_linked"),
            F.expr("any(by_link <=> false) AS is_answered"),
            F.expr("collect_list(property) AS held"),
        )
    )
    triples = (
        lookup(pairs, queries, "src", "inner")
        .selectExpr("* EXCEPT (held)", "array_contains(held, property) AS is_known")
        .filter("is_linked OR is_answered OR is_known")
    )
    return (
        lookup(triples, targets, ["property", "dest"])
        .selectExpr(
            "* EXCEPT (rank)",
            f"coalesce(rank <= n_known + {N_PROPOSALS}, false) AS is_common",
        )
        .filter("is_linked OR is_answered OR is_common")
        .fillna({"n_uses": 0})
    )


def _clear_pair_flags(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(dict.fromkeys(_PAIR_FLAGS, F.lit(False)))


def _with_popularity(candidates: DataFrame) -> DataFrame:
    # Exclude a known relationship from its own target's count to avoid label leakage.
    return candidates.withColumn(
        "popularity", F.expr("floor(log2(n_uses - int(is_known) + 1))")
    )


def _estimate_hit_rates(
    queries: DataFrame, source_candidates: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute a `score` for each combination of `FEATURES`, over all candidates of queries with known targets.

    Queries with the same property and `n_known` share their popular candidates, so these are weighted by query
    count rather than enumerated. Any overlap with `source_candidates` is subtracted to avoid double counting.
    """
    query_counts = (
        queries.filter("n_known > 0")
        .groupBy("property", "n_known")
        .agg(F.expr("count(*) AS n"))
    )
    source_candidates = source_candidates.filter("n_known > 0").withColumn(
        "n", F.lit(1)
    )
    weighted_dfs = (
        source_candidates,
        _clear_pair_flags(_popular_candidates(query_counts, targets)),
        _clear_pair_flags(
            source_candidates.filter("is_common").withColumn("n", F.lit(-1))
        ),
    )
    counts = reduce(
        DataFrame.union,
        (
            _with_popularity(df).select(*FEATURES, "is_known", "n")
            for df in weighted_dfs
        ),
    )
    return counts.groupBy(*FEATURES).agg(
        F.expr(f"count_if(is_known) / (sum(n) + {PRIOR_MISSES}) AS score")
    )


def _with_known_counts(requested: DataFrame, known_triples: DataFrame) -> DataFrame:
    """Return every requested or known (source, property) pair with `n_known` and `is_asked`."""
    combined = requested.selectExpr(*QUERY_KEYS, "true AS is_asked").union(
        known_triples.selectExpr(*QUERY_KEYS, "false")
    )
    aggregations = F.expr("count_if(NOT is_asked) AS n_known"), F.expr(
        "any(is_asked) AS is_asked"
    )
    return store(combined.groupBy(*QUERY_KEYS).agg(*aggregations))


def propose_targets(
    requested: DataFrame, known_triples: DataFrame, links: DataFrame, targets: DataFrame
) -> DataFrame:
    """Propose up to ten new targets per `src` and `property` in `requested`, from distinct triples and item links."""
    queries = _with_known_counts(requested, known_triples)
    source_candidates = store(
        _source_candidates(queries, known_triples, links, targets)
    )
    popular_candidates = _clear_pair_flags(
        _popular_candidates(queries.filter("is_asked"), targets)
    )
    new_candidates = (
        source_candidates.filter("is_asked")
        .unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy(*TRIPLE_COLUMNS, "n_uses")
        .agg(*(F.bool_or(name).alias(name) for name in _PAIR_FLAGS))
        .filter("NOT is_known")
    )
    scored = lookup(
        _with_popularity(new_candidates),
        store(_estimate_hit_rates(queries, source_candidates, targets)),
        FEATURES,
    ).fillna({"score": 0.0})
    top_candidates = get_top_n_per_key(
        scored, QUERY_KEYS, [F.desc("score"), F.desc("n_uses"), "dest"], N_PROPOSALS
    )
    return top_candidates.select(*QUERY_KEYS, "place", "dest", "score")


def propose_most_frequent(
    requested: DataFrame, known_triples: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return baseline proposals: the property's ten most frequent targets that the source does not have yet."""
    candidates = _popular_candidates(
        _with_known_counts(requested, known_triples).filter("is_asked"), targets
    )
    return get_top_n_per_key(
        candidates.join(known_triples, list(TRIPLE_COLUMNS), "anti"),
        QUERY_KEYS,
        ["rank"],
        N_PROPOSALS,
    )


def complete_relationships(
    pages: PageGraph, items: ItemGraph, folder: str
) -> DataFrame:
    """Hold out the relationships whose `src` and `dest` end in the same character, and propose targets for them.

    The report in `folder` counts the held-out relationships recovered by the model and by the baseline.
    """
    triples = store(items.relationships.distinct())
    is_held_out = F.expr("right(src, 1) = right(dest, 1)")
    held_out = triples.filter(is_held_out)
    known_triples = triples.filter(~is_held_out)
    targets = rank_targets(known_triples)
    links = links_between_items(pages, placed_items(pages, items))
    proposals = store(propose_targets(held_out, known_triples, links, targets))
    scored = held_out
    for name, proposed in (
        ("hits", proposals),
        ("baseline_hits", propose_most_frequent(held_out, known_triples, targets)),
    ):
        scored = scored.join(
            proposed.selectExpr(*TRIPLE_COLUMNS, f"place AS {name}"),
            list(TRIPLE_COLUMNS),
            "left",
        )
    metric_exprs = (
        "count(*) AS n_held_out",
        "count(hits) AS hits",
        "count(baseline_hits) AS baseline_hits",
    )
    write_report(
        proposals.sparkSession,
        folder,
        scored.selectExpr(*metric_exprs).first().asDict(),
    )
    return proposals


def relationship_completion(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank candidate targets for held-out relationships, using the remaining relationships and the page links."""
    return complete_relationships(
        *read_graphs(spark, data_dir, facts()),
        folder or new_folder(spark, "completion"),
    )
