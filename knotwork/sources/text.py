"""Read and write dumps as text files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.keyed import add_running_totals
from knotwork.scratch import store
from knotwork.session import configure, get_shuffle_partitions, create_literal_table

# Spark numbers part files with five digits; more files would not sort by name.
MAX_PART_FILES = 99_999

LINE_EXPR = "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line"

# Keep each row on one line. JSON treats tabs like line breaks: whitespace between values, invalid inside strings.
SINGLE_LINE_EXPR = "replace(replace(line, '\\n', '\\t'), '\\r', '\\t')"

# The digits of a line's position encode its file number, its split's byte offset and its index within the split.
_PER_SPLIT, _PER_FILE = 10**10, 10**25
_URI_SCHEME_PATTERN = "^[^/]*/+"


def read_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, folders or globs of plain or compressed text as `line_no`, `file` and `line`.

    Numbering lines consecutively across files would need an extra pass. `line_no` is therefore a wide decimal
    sort key that orders lines by position in `paths`, file name, split and position within the split.
    """
    reader = configure(spark).read.option("lineSep", "\n")
    dfs = []
    file_numbers = count()
    for path in [paths] if isinstance(paths, str) else paths:
        lines = reader.text(path)
        names = sorted(
            {re.sub(_URI_SCHEME_PATTERN, "", file) for file in lines.inputFiles()}
        )
        # Broadcast only the file list, which Spark already holds on the driver.
        files = F.broadcast(
            create_literal_table(
                spark, list(zip(names, file_numbers)), "name string, file_no bigint"
            )
        )
        indexed_lines = lines.selectExpr(
            f"regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', '') AS name",
            f"_metadata.file_block_start * {_PER_SPLIT}BD + monotonically_increasing_id() % {1 << 33} AS place",
            "_metadata.file_path AS file",
            LINE_EXPR,
        )
        line_no = f"CAST(coalesce(file_no, raise_error('unlisted file ' || file)) * {_PER_FILE} + place AS decimal(38))"
        dfs.append(
            indexed_lines.join(files, "name", "left").selectExpr(
                f"{line_no} AS line_no", "file", "line"
            )
        )
    return reduce(DataFrame.union, dfs)


def number_lines(lines: DataFrame) -> DataFrame:
    """Renumber the `line_no` of `read_dump` consecutively from 1, using a running total over split sizes only."""
    with_split = store(
        lines.selectExpr(
            f"line_no - line_no % {_PER_SPLIT} AS split", "line_no", "line"
        )
    )
    sizes = store(
        with_split.groupBy("split").agg(
            F.expr("count(*) AS n_lines"), F.expr("max(line_no) AS last_place")
        )
    )
    totals = add_running_totals(sizes, [], ["split"], last_line_no=F.col("n_lines"))
    return with_split.join(totals, "split").selectExpr(
        "last_line_no - bigint(last_place - line_no) AS line_no", "line"
    )


def write_dump(lines: DataFrame, folder: str, n_files: int | None = None) -> None:
    """Write `line` as text files that are sorted by `line_no` when read in file name order."""
    n_files = min(n_files or get_shuffle_partitions(lines.sparkSession), MAX_PART_FILES)
    sorted_lines = lines.repartitionByRange(n_files, "line_no").sortWithinPartitions(
        "line_no"
    )
    sorted_lines.selectExpr(SINGLE_LINE_EXPR).write.text(folder)


def write_array_dump(elements: DataFrame, folder: str) -> None:
    """Like `write_dump`, but the concatenated files form a single JSON array with one element per line."""
    last = elements.agg(
        F.max_by(F.struct("line_no", "line"), "line_no").alias("last")
    ).select("last.*")
    framing = last.selectExpr(
        "line_no", "stack(3, 0, '[', 2, line, 3, ']') AS (part, line)"
    ).filter("line IS NOT NULL")
    body = elements.join(last, "line_no", "anti").selectExpr(
        "line_no", "1", "concat(line, ',')"
    )
    write_dump(
        framing.union(body).selectExpr("struct(part, line_no) AS line_no", "line"),
        folder,
    )
