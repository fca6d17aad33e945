"""Deterministic sampling of both dumps that preserves matches between pages and items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.operators.entities import parse_entities, title_key
from knotwork.operators.pages import parse_pages
from knotwork.scratch import new_folder, store
from knotwork.sources.tables import read_lines
from knotwork.sources.text import write_array_dump, write_dump

DEFAULT_SAMPLE_RATE = 0.1


def sample_dumps(
    page_lines: DataFrame,
    entity_lines: DataFrame,
    rate: float = DEFAULT_SAMPLE_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return `dump`, `line_no`, `kind`, `title` and `line` for all properties and the sampled pages and items.

    Sampling is by title hash, so pages and items that share a title are included or excluded together without a
    join. Items with no English title are sampled by line number.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate!r}")

    def is_sampled(key_column: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_column), 11) < rate * 2**53
        )

    pages = parse_pages(page_lines).filter(is_sampled("title"))
    title = F.when((F.col("route") == "item") & (title_key() != ""), title_key())
    entities = parse_entities(entity_lines).withColumn("title", title)
    is_sampled_item = F.when(F.isnull("title"), is_sampled("line_no")).otherwise(
        is_sampled("title")
    )
    entities = entities.filter(
        (F.col("route") == "property") | (F.col("route") == "item") & is_sampled_item
    )
    pages = pages.selectExpr(
        "'pages' AS dump",
        "line_no",
        "'page' AS kind",
        "title",
        "if(is_json, line, '{}') AS line",
    )
    return pages.union(
        entities.selectExpr("'entities'", "line_no", "route", "title", "element")
    )


def write_sample(sample: DataFrame, root: str) -> None:
    """Write `root`/pages and `root`/entities with the same formats and line order as the full dumps."""
    with HadoopFiles(sample.sparkSession).creating(root) as staging_dir:
        write_dump(sample.filter("dump = 'pages'"), f"{staging_dir}/pages")
        write_array_dump(sample.filter("dump = 'entities'"), f"{staging_dir}/entities")


def dump_sample(
    spark: SparkSession,
    data_dir: str,
    rate: float = DEFAULT_SAMPLE_RATE,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Write a sample of both dumps for test builds and return one row per sampled line."""
    dumps = read_lines(spark, data_dir, "page_dump"), read_lines(
        spark, data_dir, "entity_dump"
    )
    sample = store(sample_dumps(*dumps, rate, seed))
    write_sample(sample, folder or new_folder(spark, "sample"))
    return sample.drop("line")
