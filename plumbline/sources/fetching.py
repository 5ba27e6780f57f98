"""Download source files on the executors: small files in a single read, and large files in parts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from plumbline.runtime import checkpoint, flat_map_rows, task_count
from plumbline.sources import files, hadoop_stores
from plumbline.sources.landing import EMPTY, NOT_FOUND, SOURCE_FILE_COLUMNS, UNREADABLE
from plumbline.sources.stores import HTTP_URL_PATTERN, FileVersion, iter_http_parts

# Files above this size are fetched and landed in parts of this size.
PART_BYTES = 32 * 2**20

_FILES_PER_TASK = 10_000
_OUTCOME_SCHEMA = "file_name string, source_name string, source_url string, reason string, error string"
_PROBED_SCHEMA = (
    f"{_OUTCOME_SCHEMA}, location string, way string, size_bytes long, modified long"
)
_FETCHED_SCHEMA = f"{_OUTCOME_SCHEMA}, part_no int, is_last boolean, content binary"

RowMapper = Callable[[dict], Iterator[dict]]


def download(offers: DataFrame) -> DataFrame:
    """Add the `content` of each `source_url`, or a failure `reason` and any `error`. Failures are isolated per file.

    Tasks probe each URL and then read it. A file larger than `PART_BYTES` produces one row per `part_no`, and its
    parts are read in parallel; an HTTP response is streamed through a single task. Files in a store for which tasks
    have no client fall back to Spark's built-in readers.
    """
    locations_df = offers.select(
        *SOURCE_FILE_COLUMNS, col("source_url").alias("location")
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        _fetch_by_read_method(locations_df),
    )


def _fetch_by_read_method(locations_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the files that failed probing, then the fetched rows for each read method in use."""
    probed_df = _probe_locations(locations_df)
    yield probed_df.filter("way IS NULL").selectExpr(
        *SOURCE_FILE_COLUMNS, "reason", "error", "binary(NULL) AS content"
    )
    for read_method, count, total_bytes in (
        probed_df.groupBy("way").agg(F.count("*"), F.sum("size_bytes")).collect()
    ):
        group_df = probed_df.filter(col("way") == read_method)
        if read_method == "whole":
            yield _fetch_from_storage(group_df, count, total_bytes).drop(
                "part_no", "is_last"
            )
        elif read_method == "parts":
            # Make `part_no` non-nullable so that a filter can prune this branch before it reads any data.
            yield _fetch_from_storage(group_df, count, total_bytes).withColumn(
                "part_no", coalesce("part_no", lit(0))
            )
        elif read_method == "web":
            yield _fetch_from_web(group_df, count)
        elif read_method == "hadoop":
            scanned_df, copied_df = hadoop_stores.fetch(
                group_df.select(SOURCE_FILE_COLUMNS), count, PART_BYTES
            )
            yield from (scanned_df, *_fetch_by_read_method(copied_df))


def _probe_locations(locations_df: DataFrame) -> DataFrame:
    """Add each `location`'s read method (`way`) and, for files in storage, its version; or else a failure `reason`."""
    stores = files.get_task_stores(locations_df.sparkSession)
    part_bytes = PART_BYTES

    def probe(row: dict) -> Iterator[dict]:
        if not row["location"]:
            yield row | {"reason": NOT_FOUND}
        elif row["on_web"] or not stores.reaches(row["location"]):
            yield row | {"way": "web" if row["on_web"] else "hadoop"}
        elif (version := stores.version(row["location"])).size_bytes:
            yield row | version._asdict() | {
                "way": "parts" if version.size_bytes > part_bytes else "whole"
            }
        else:
            yield row | {"reason": EMPTY}

    num_tasks = int(locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged_df = locations_df.withColumn(
        "on_web", col("location").rlike(HTTP_URL_PATTERN)
    ).repartition(num_tasks, "file_name")
    return checkpoint(
        flat_map_rows(flagged_df, _with_error_capture(probe), _PROBED_SCHEMA)
    )


def _fetch_from_storage(
    probed_df: DataFrame, count: int, total_bytes: int
) -> DataFrame:
    spark = probed_df.sparkSession
    part_bytes = PART_BYTES
    stores = files.get_task_stores(spark)

    def read_part(part: dict) -> Iterator[dict]:
        version = FileVersion(part["size_bytes"], part["modified"])
        offset = part["part_no"] * part_bytes
        content = stores.read(
            part["location"],
            version,
            offset,
            min(part_bytes, version.size_bytes - offset),
        )
        yield part | {
            "content": content,
            "is_last": offset + part_bytes >= version.size_bytes,
        }

    num_tasks = max(
        task_count(spark, count, 100, _FILES_PER_TASK),
        math.ceil(total_bytes / (2 * part_bytes)),
    )
    parts_df = probed_df.withColumn(
        "part_no", expr(f"explode(sequence(0, int((size_bytes - 1) div {part_bytes})))")
    )
    return flat_map_rows(
        parts_df.repartition(num_tasks, "file_name", "part_no"),
        _with_error_capture(read_part),
        _FETCHED_SCHEMA,
    )


def _fetch_from_web(probed_df: DataFrame, count: int) -> DataFrame:
    """Download over HTTP.

    Sizes are unknown up front, so responses are checkpointed before being split into single-part and multipart files.
    """
    part_bytes = PART_BYTES

    def read_response(row: dict) -> Iterator[dict]:
        for part_no, (content, is_last) in enumerate(
            iter_http_parts(row["location"], part_bytes)
        ):
            # Mutate the input row so that a mid-stream failure is recorded with the preceding parts.
            row["part_no"] = None if is_last and not part_no else part_no
            yield row | {"content": content, "is_last": is_last}

    partitioned_df = probed_df.repartition(
        task_count(probed_df.sparkSession, count, 1, _FILES_PER_TASK), "file_name"
    )
    return checkpoint(
        flat_map_rows(
            partitioned_df, _with_error_capture(read_response), _FETCHED_SCHEMA
        )
    )


def _with_error_capture(mapper: RowMapper) -> RowMapper:
    """Wrap `mapper` so that a read error yields a row with a failure reason instead of failing the task."""

    def wrapper(row: dict) -> Iterator[dict]:
        try:
            yield from mapper(row)
        except (OSError, ValueError, HTTPException, pa.ArrowException) as error:
            is_missing = isinstance(error, (FileNotFoundError, NotADirectoryError))
            yield row | {
                "reason": NOT_FOUND if is_missing else UNREADABLE,
                "error": str(error),
            }

    return wrapper
