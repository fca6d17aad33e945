"""Extract a self-contained subgraph for each realm."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.functions.documents import (
    json_object,
    object_members,
    object_from_members,
)
from knotwork.graph.network import STEPS_PER_JOB, Network, Superstep
from knotwork.operators.claims import (
    INSTANCE_OF,
    SUBCLASS_OF,
    REALM,
    TRIPLE_COLUMNS,
    facts,
    related_by,
    relationships,
)
from knotwork.operators.items import ItemGraph
from knotwork.operators.keyed import lookup
from knotwork.operators.languages import (
    DEFAULT_LANGUAGES,
    Languages,
    other_fields_verbatim,
    trimmed_sections,
)
from knotwork.operators.weights import read_weighted_items
from knotwork.scratch import new_folder, store
from knotwork.session import run_concurrently

_REACHABILITY_STEP = Superstep(
    sends="is_new", merge=["NOT any(stays) AS is_new"], lanes=["realm"]
)


def _find_reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `id` reachable from each `realm`'s seeds in zero or more hops. `seeds` must be distinct."""
    state = seeds.withColumn("is_new", F.lit(True))
    with Network(edges) as network:
        while True:
            next_state = network.advance(state, _REACHABILITY_STEP, STEPS_PER_JOB)
            state, metrics = network.store_measured(
                next_state, n_new=F.count_if("is_new")
            )
            if not metrics["n_new"]:
                return state.select("realm", "id")


def extract_realm_subgraphs(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each subgraph's items (`realm`, `id`, `role`) and relationships, given distinct `triples`.

    Members keep all their outgoing relationships, whose destinations are the neighbours. Neighbours and classes
    keep only their instance-of and subclass-of relationships.
    """
    members = related_by(triples, REALM).selectExpr("dest AS realm", "src")
    hierarchy_edges = triples.filter(F.col("property").isin(INSTANCE_OF, SUBCLASS_OF))
    member_edges = store(lookup(triples, members, "src", "inner"))
    neighbours = member_edges.selectExpr("realm", "dest AS src").distinct()
    # Compute the first hop separately so that the iterative traversal only processes classes.
    direct_classes = lookup(hierarchy_edges, neighbours, "src", "inner").selectExpr(
        "realm", "dest AS id"
    )
    class_edges = hierarchy_edges.join(
        hierarchy_edges.selectExpr("dest AS src").distinct(), "src", "semi"
    )
    classes = _find_reachable(
        store(direct_classes.distinct()), class_edges.selectExpr("src", "dest AS dst")
    )
    roles = store(
        members.selectExpr("realm", "src AS id", "0 AS rank")
        .union(neighbours.selectExpr("*", "1"))
        .union(classes.selectExpr("*", "2"))
        .groupBy("realm", "id")
        .agg(F.expr("array('member', 'neighbour', 'class')[min(rank)] AS role"))
    )
    non_members = roles.filter("role != 'member'").selectExpr("realm", "id AS src")
    return roles, member_edges.unionByName(
        store(lookup(hierarchy_edges, non_members, "src", "inner"))
    )


def _write_by_realm(records: DataFrame, folder: str) -> None:
    records.toDF("realm", "record").hint("rebalance", "realm").write.partitionBy(
        "realm"
    ).text(folder)


def write_extracts(
    graph: ItemGraph, weighted_items: DataFrame, folder: str
) -> DataFrame:
    """Write `folder`/<output>/realm=<id> as JSON Lines and return one row per entity in each extract.

    The entities in `graph` must have a `facts` column and a `fields` column containing their JSON members.
    """
    roles, edges = extract_realm_subgraphs(
        store(relationships(graph.latest_items("facts")).distinct())
    )
    out_degrees = edges.groupBy("realm", F.expr("src AS id")).agg(
        F.expr("count(*) AS n_relationships")
    )
    latest_items = graph.latest_lines("item").join(
        weighted_items.select("id", "weight"), "id", "left"
    )
    items = store(
        lookup(roles.join(out_degrees, ["realm", "id"], "left"), latest_items, "id")
    )
    usage_counts = edges.groupBy("realm", F.expr("property AS id")).agg(
        F.expr("count(*) AS n_relationships")
    )
    properties = store(
        lookup(usage_counts, graph.latest_lines("property"), "id").withColumn(
            "role", F.lit("property")
        )
    )

    def join_entity_fields(df: DataFrame) -> DataFrame:
        return lookup(df, graph.lines.select("line_no", "fields"), "line_no", "inner")

    outputs = {
        "items": join_entity_fields(items).select(
            "realm",
            object_from_members(object_members(json_object("weight")), "fields"),
        ),
        "properties": join_entity_fields(properties).select(
            "realm", object_from_members("fields")
        ),
        "relationships": edges.select("realm", json_object(*TRIPLE_COLUMNS)),
    }
    with HadoopFiles(edges.sparkSession).creating(folder) as staging_dir:
        write_tasks = [
            partial(_write_by_realm, df, f"{staging_dir}/{name}")
            for name, df in outputs.items()
        ]
        run_concurrently(edges.sparkSession, *write_tasks)
    entities = items.unionByName(properties, allowMissingColumns=True).fillna(
        {"n_relationships": 0}
    )
    return entities.selectExpr(
        "realm",
        "role",
        "id",
        "line_no IS NOT NULL AS described",
        "weight",
        "n_relationships",
    )


def realm_extracts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    languages: Languages = DEFAULT_LANGUAGES,
) -> DataFrame:
    """Write one extract per realm, containing its members, their neighbours and classes, and the properties used."""
    # Drop an item's own `weight` field, because extracts always use the page weight.
    other_fields = F.when(
        F.col("route") == "item", other_fields_verbatim("weight")
    ).otherwise(other_fields_verbatim())
    fields = F.concat_ws(",", trimmed_sections(languages), other_fields).alias("fields")
    weighted_items, graph = read_weighted_items(spark, data_dir, facts(), fields)
    return write_extracts(graph, weighted_items, folder or new_folder(spark, "realms"))
