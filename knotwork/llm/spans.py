"""Merge half-open `[start, end)` spans and remove them from text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.tasks import configure_arrow_batches


def merge_spans(starts: str, ends: str) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted arrays of their starts and ends."""
    merged_starts = (
        f"filter({starts}, (start, i) -> i = 0 OR start > get({ends}, i - 1))"
    )
    merged_ends = f"filter({ends}, (stop, i) -> i + 1 = size({ends}) OR stop < get({starts}, i + 1))"
    return F.expr(
        f"zip_with({merged_starts}, {merged_ends}, (start, stop) -> named_struct('start', start, 'end', stop))"
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return text
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_spans, texts.to_pylist(), spans.to_pylist()), texts.type
    )


def remove_byte_spans(spark: SparkSession, text: str, spans: Column | str) -> Column:
    """Return the UTF-8 bytes of `text` with the given byte spans removed. Spans must be sorted and disjoint."""
    configure_arrow_batches(spark)
    return F.arrow_udf(_remove_spans_batch, "binary")(F.col(text).cast("binary"), spans)
