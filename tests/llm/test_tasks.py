"""Tests for distributing Python functions across Spark tasks."""

from pyspark.sql import functions as F

from knotwork.llm.tasks import map_groups
from knotwork.session import override_settings


def test_hot_key_is_split_across_partitions_after_join_on_same_key(spark):
    keys_df = spark.range(5).toDF("key").hint("merge")
    joined_df = (
        spark.range(100).selectExpr("id DIV 100 AS key", "id").join(keys_df, "key")
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mapped_df = map_groups(
            joined_df, ["key", "id"], lambda rows: [[rows["id"]]], "id long"
        )
        assert mapped_df.select(F.spark_partition_id()).distinct().count() > 1
