"""Export weighted items and the edges between them as CSV for bulk loading into a graph store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.operators.claims import facts
from knotwork.operators.keyed import lookup, add_running_totals
from knotwork.operators.weights import read_weighted_items
from knotwork.scratch import new_folder, store

SCHEMAS = {
    "nodes": "number bigint, id string, title string, weight double",
    "edges": "src_no bigint, dest_no bigint, property string",
}

# Use RFC 4180 quoting and preserve text exactly, including whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_graph(weighted_items: DataFrame, relationships: DataFrame, root: str) -> None:
    """Write `root`/nodes, numbered from 0 in `id` order, and the edges between those nodes to `root`/edges."""
    numbered_items = add_running_totals(
        store(weighted_items), [], ["id"], position=F.lit(1)
    )
    nodes = store(
        numbered_items.selectExpr("position - 1 AS number", "id", "title", "weight")
    )
    edges = relationships
    for endpoint in ("src", "dest"):
        edges = lookup(
            edges,
            nodes.selectExpr(f"id AS {endpoint}", f"number AS {endpoint}_no"),
            endpoint,
            "inner",
        )
    with HadoopFiles(nodes.sparkSession).creating(root) as staging_dir:
        for name, df in (
            ("nodes", nodes),
            ("edges", edges.select("src_no", "dest_no", "property").distinct()),
        ):
            df.write.csv(f"{staging_dir}/{name}", quoteAll=True, **CSV_OPTIONS)


def read_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the exported nodes and edges. No null strings are written, so nulls are restored to empty strings."""
    nodes, edges = (
        spark.read.csv(
            f"{root}/{name}", schema, multiLine=True, mode="FAILFAST", **CSV_OPTIONS
        ).fillna("")
        for name, schema in SCHEMAS.items()
    )
    return nodes, edges


def validate_referential_integrity(nodes: DataFrame, edges: DataFrame) -> None:
    """Raise `ValueError` if an edge references a missing node."""
    endpoints = edges.selectExpr("explode(array(src_no, dest_no)) AS number").distinct()
    if missing_node := endpoints.join(nodes, "number", "anti").first():
        raise ValueError(
            f"an edge ends at {missing_node.number}, which is not among the written nodes"
        )


def graph_store_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export and validate the graph. Return one row per edge, plus one per node with no outgoing edges."""
    weighted_items, item_graph = read_weighted_items(spark, data_dir, facts())
    root = folder or new_folder(spark, "graph")
    write_graph(weighted_items, item_graph.relationships, root)
    nodes, edges = read_graph(spark, root)
    validate_referential_integrity(nodes, edges)
    edges_with_dest = lookup(
        edges, nodes.selectExpr("number AS dest_no", "id AS dest"), "dest_no"
    )
    sources = nodes.toDF("src_no", "src", "title", "weight")
    sink_nodes = sources.select("src_no").join(
        edges.select("src_no").distinct(), "src_no", "anti"
    )
    result = lookup(
        edges_with_dest.unionByName(sink_nodes, allowMissingColumns=True),
        sources,
        "src_no",
    )
    return result.select(
        "src", "dest", "property", "src_no", "dest_no", "title", "weight"
    )
