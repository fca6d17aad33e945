"""Match page creations and moves with the item edits that link to those pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.incremental.table import KeyedTable
from knotwork.operators.entities import parse_entities, title_key
from knotwork.operators.keyed import lookup
from knotwork.operators.pages import parse_pages
from knotwork.scratch import new_folder, store
from knotwork.streaming.job import StreamJob

# Maximum time between two matching edits, in either direction: one hour.
MAX_LAG_MICROS = 3_600_000_000


def _explode_adjacent_slots(edits: DataFrame) -> DataFrame:
    return edits.withColumn("slot", F.expr("explode(sequence(slot - 1, slot + 1))"))


def match_edits(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join page edits to item edits with the same title within `MAX_LAG_MICROS`.

    The join key includes a time bucket (`slot`), so a hot title is never joined against its entire history.
    """
    pages = pages.selectExpr(
        "rev_id AS page_rev_id", "wid", "title", "slot", "micros AS page_micros"
    )
    items = items.selectExpr(
        "rev_id AS entity_rev_id", "entity_id", "title", "slot", "micros"
    )
    columns = ["page_rev_id", "entity_rev_id", "wid", "title", "entity_id"]
    pairs = (
        lookup(items, _explode_adjacent_slots(pages), ["title", "slot"], "inner")
        .filter(f"abs(micros - page_micros) <= {MAX_LAG_MICROS}")
        .selectExpr(*columns, "(micros - page_micros) DIV 1000000 AS lag_seconds")
    )
    unmatched_pages = pages.join(
        pairs.select("page_rev_id").distinct(), "page_rev_id", "anti"
    )
    return pairs.unionByName(
        unmatched_pages.select("page_rev_id", "wid", "title"), allowMissingColumns=True
    )


class PageItemPairs(StreamJob):
    """Maintain matched edits from the two feeds, along with the page edits that are still unmatched.

    A stream-stream outer join would require a watermark and drop late rows. Instead, the few columns needed for
    matching are stored by time bucket, and each batch rematches the page edits in the same or adjacent buckets.
    """

    inputs = ("page_edits", "entity_edits")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edits = KeyedTable(
            spark, f"{folder}/edits", ["slot", "title", "rev_id", "is_page"]
        )
        self.table = KeyedTable(spark, f"{folder}/table", ["page_rev_id"])

    def transform(self, page_edits: DataFrame, entity_edits: DataFrame) -> DataFrame:
        common_columns = ["rev_id", "title", "unix_micros(edited_at) AS micros"]
        pages = parse_pages(page_edits.filter("op IN ('create', 'move')")).selectExpr(
            *common_columns, "true AS is_page", "wid"
        )
        items = (
            parse_entities(entity_edits.filter("op != 'delete'"))
            .withColumn("title", title_key())
            .filter("route = 'item' AND title != ''")
            .selectExpr(*common_columns, "false AS is_page", "entity_id")
        )
        edits = pages.unionByName(items, allowMissingColumns=True)
        return edits.withColumn("slot", F.expr(f"micros DIV {MAX_LAG_MICROS}"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edits.commit(batch_id, batch_df.distinct())
        pages = store(self._edits_near(batch_df, batch_id).filter("is_page"))
        self.table.commit(
            batch_id,
            match_edits(pages, self._edits_near(pages, batch_id).filter("NOT is_page")),
        )

    def _edits_near(self, edits: DataFrame, batch_id: int) -> DataFrame:
        return self.edits.read(
            before=batch_id + 1,
            matching=_explode_adjacent_slots(edits.select("title", "slot")),
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_page_item_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return created and moved pages joined to the item edits that link to them, including unmatched pages."""
    return PageItemPairs(spark, folder or new_folder(spark, "pairs")).replay(data_dir)
