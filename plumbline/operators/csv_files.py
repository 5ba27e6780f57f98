"""Parsing for DataFrames of whole CSV files (`file_name`, `content`), each with its own header and dialect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    reverse,
    size,
    transform,
    when,
)

from plumbline.functions import csv_text
from plumbline.operators.columns import with_columns_evaluated_once
from plumbline.runtime import source_size_bytes

RECORD_KEY = ("file_name", "line_no")

BLOCK_RECORDS = 2_000
# Each file is held in a single column value, so it must be smaller than this limit.
LARGEST_FILE_BYTES = 2**31


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, the array of column names from the file's first record, or an empty array if there is none."""
    first_record_df = with_columns_evaluated_once(
        files, {"_first": csv_text.extract_first_record(col("content"))}
    )
    header = coalesce(csv_text.cells(col("_first")), array())
    return with_columns_evaluated_once(first_record_df, {"header": header}).drop(
        "_first"
    )


def missing_columns(required: Sequence[str]) -> Column:
    """Return a sorted array of the `required` names missing from `header`. Names must match exactly."""
    return array_except(lit(sorted(required)), "header")


def parse_data_records(files: DataFrame, *keep: str) -> DataFrame:
    """Return one row per data record, with `file_name`, `line_no` (the header is 1), `cells` and the `keep` columns.

    If a single file could dominate the input, blocks of records are repartitioned across cores before parsing to
    avoid skew. In larger inputs no single file can become a straggler, so the shuffle is skipped.
    """
    lines_df = with_columns_evaluated_once(
        files, {"_lines": csv_text.records(col("content"))}
    ).filter("size(_lines) > 1")
    block_starts = expr(f"explode(sequence(2, size(_lines), {BLOCK_RECORDS}))")
    blocks_df = lines_df.withColumn("_start", block_starts).select(
        "file_name",
        *keep,
        "_start",
        F.slice("_lines", col("_start"), BLOCK_RECORDS).alias("_block"),
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if (
        not files.isStreaming
        and source_size_bytes(files) < LARGEST_FILE_BYTES * parallelism
    ):
        blocks_df = blocks_df.repartition(parallelism, "file_name", "_start")
    return blocks_df.select(
        "*", posexplode("_block").alias("_offset", "_record")
    ).select(
        "file_name",
        (col("_start") + col("_offset")).cast("bigint").alias("line_no"),
        explode(array(csv_text.cells(col("_record")))).alias("cells"),
        *keep,
    )


def parse_named_records(
    files: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Parse the data records of files that have all `required` columns, selecting cells by header name.

    For duplicate column names, the last occurrence is used. Cells missing from a record or header are null.
    The `extras` expressions precede the data columns and may reference the record's `cells`, the header's
    `width`, and `counted`, the position of the last occurrence of each header name.
    """
    names = [*required, *optional]
    width = size("header")

    def last_index_of(name: Column) -> Column:
        position_from_end = array_position(reverse("header"), name)
        return when(position_from_end > 0, width - position_from_end).cast("int")

    valid_files_df = with_header(files).filter(size(missing_columns(required)) == 0)
    position_cols = {
        "positions": transform(lit(names), last_index_of),
        "counted": transform(array_distinct("header"), last_index_of),
    }
    indexed_df = valid_files_df.withColumns({"width": width, **position_cols})
    return parse_data_records(indexed_df, "width", *position_cols).select(
        *RECORD_KEY,
        *extras,
        *(
            expr(f"get(cells, get(positions, {index}))").alias(name)
            for index, name in enumerate(names)
        ),
    )


def parse_records_with_shape(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Like `parse_named_records`, adding `shape`: 'short', 'long' or 'ok' relative to the header's column count."""
    width_diff = size("cells") - col("width")
    shape = when(width_diff < 0, "short").when(width_diff > 0, "long").otherwise("ok")
    return parse_named_records(files, required, extras=[shape.alias("shape")])


def skipped_files(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files skipped for missing required columns, along with the names of those columns."""
    missing_columns_df = with_header(files).select(
        "file_name", missing_columns(required).alias("missing_columns")
    )
    return missing_columns_df.filter(size("missing_columns") > 0)
