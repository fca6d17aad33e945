"""Heavy hitter detection for titles that receive a large share of all links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.pages import read_pages
from knotwork.scratch import store_measured

HEAVY_HITTER_THRESHOLD = 0.002


def find_heavy_hitters(
    pages: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find targets with at least `min_share` of the links in `targets`, without counting every title.

    A frequent-items sketch (Karp, Shenker and Papadimitriou) keeps at most 2 / `min_share` candidates, with
    no false negatives. A second pass counts only those candidates, which keeps the shuffle small.
    """
    target_lists, metrics = store_measured(
        pages.select("targets"), total=F.sum(F.size("targets"))
    )
    links = target_lists.selectExpr("explode(targets) AS target")
    candidates = links.freqItems(["target"], min_share / 2).selectExpr(
        "explode(target_freqItems) AS target"
    )
    return (
        links.join(F.broadcast(candidates), "target", "semi")
        .groupBy("target")
        .agg(F.expr("count(*) AS approx_links"))
        .withColumn("total_links", F.lit(metrics["total"]).cast("bigint"))
        .filter(F.col("approx_links") / F.col("total_links") >= min_share)
    )


def approx_heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with at least 0.2% of all links, which cause data skew in a build."""
    return find_heavy_hitters(read_pages(spark, data_dir))
