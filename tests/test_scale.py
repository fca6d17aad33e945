"""Scalability tests for skew handling, single-pass parsing and intermediate tables on shared storage."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.functions.documents import json_object, object_members
from knotwork.graph import network
from knotwork.operators.claims import claim_statements, read_relationships
from knotwork.operators.entities import item_title_keys
from knotwork.operators.keyed import (
    make_skew_join,
    lookup,
    add_running_totals,
    get_top_n_per_key,
)
from knotwork.operators.languages import entity_language_trim
from knotwork.operators.pages import page_records
from knotwork.plans.exports import unpack_dumps
from knotwork.scratch import scratch_scope, get_checkpoint_dir, store
from knotwork.session import override_settings, clone_session
from knotwork.sources import tables
from knotwork.sources.text import read_dump
from tests.compare import assert_rows, collect_rows
from tests.samples import make_item, write_dataset

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_applies_between_aggregations(spark, skewed):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_settings(spark, skew_settings):
        joined_df = (
            lookup(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("count"), F.max("id"))
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(get_top_n_per_key(skewed, "key", ["id"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_running_totals_accumulate_across_hot_key_partitions(skewed):
    expected = [(0, n, n // 3 + 1) if n % 3 == 0 else (n, n, 1) for n in range(N_ROWS)]
    with override_settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(add_running_totals(skewed, "key", ["id"], place=F.lit(1)), expected)


def test_duplicate_edges_are_split_across_adjacency_lists(spark, skewed, monkeypatch):
    monkeypatch.setattr(network, "MAX_LIST", 500)
    with network.Network(skewed.selectExpr("key AS src", "-1L AS dst")) as graph:
        messages_df = graph.store(
            graph.messages(graph.vertices, "id = 0").filter("NOT stays").select("part")
        )
    sizes = Counter(collect_rows(messages_df))
    assert sizes.total() == N_ROWS / 3 and max(sizes.values()) < 600


def test_supersteps_shuffle_only_messages_and_preserve_session_config(spark, skewed):
    original_conf = spark.conf.getAll
    step = network.Superstep(sends="true", merge=["sum(n) AS n"])
    with network.Network(skewed.toDF("src", "dst")) as graph, patch.object(
        network, "store"
    ) as mock_store:
        graph.store(graph.advance(graph.vertices.selectExpr("id", "1 AS n"), step, 3))
        assert spark.conf.getAll == original_conf
        plan = (
            mock_store.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
        )
    # Expect one shuffle for the adjacency lists, one for the vertices and one per superstep.
    assert len(set(re.findall(r"plan_id=\d+", plan))) == 2 + 3
    assert plan.count("InMemoryTableScan") == 3


@pytest.mark.parametrize(
    "job",
    [
        page_records,
        item_title_keys,
        entity_language_trim,
        claim_statements,
        read_relationships,
    ],
)
def test_dump_is_parsed_once_without_shuffle(spark, built, job):
    plan = get_final_plan(job(spark, built.folder))
    # Exclude the fallback branch, which parses rewritten text only for lines with extreme literals.
    n_fallback_parses = plan.count("parseJson(concat([, transform(")
    assert plan.count("parseJson") + plan.count("from_json") - n_fallback_parses == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_parse_partitions_setting_repartitions_input(spark, built):
    with override_settings(spark, {tables.PARSE_PARTITIONS_CONF: "5"}):
        assert (
            page_records(spark, built.folder)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == 5
        )


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = make_skew_join(store(skewed), "key")(
            spark.range(3).selectExpr("id DIV 2 AS key")
        )
        sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert (
        sizes.total() == 2 * N_ROWS / 3 + 1 and max(sizes.values()) < sizes.total() / 3
    )


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file://"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_cloned_session_inherits_modifiable_settings(spark):
    parent = spark.newSession()
    parent.conf.set("fs.example.option", "kept")
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "3"})
    assert [
        clone.conf.get(name)
        for name in ("fs.example.option", "spark.sql.shuffle.partitions")
    ] == ["kept", "3"]


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_object_members_are_serialized_once(spark):
    text_col = F.when(F.col("id") > 0, F.lit("é😀")).alias("text")
    members_df = spark.range(3).select(
        F.when(F.col("id") < 2, object_members(json_object(text_col))).alias("members")
    )
    assert collect_rows(members_df) == [(None,), ('"text":"é😀"',), (None,)]
    assert get_final_plan(members_df).count("é😀") == 1


def test_unpacked_entity_dump_is_compressed(spark, tmp_path):
    lines = [make_item(f"Q{number}", "Title", [("P1", 1)]) for number in range(500)]
    settings = unpack_dumps(
        spark, write_dataset(tmp_path, entity_dump=lines).folder, ["properties"]
    )
    assert HadoopFiles(spark).size(settings.entity_dump) < sum(map(len, lines)) / 4
    assert_rows(
        read_dump(spark, settings.entity_dump).select("line"),
        [(line,) for line in lines],
    )
