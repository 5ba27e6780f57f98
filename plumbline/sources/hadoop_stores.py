"""Read from stores that only Spark's Hadoop client can open, such as mount tables or ones with Spark-only credentials.

Spark's readers plan scans from a list of paths on the driver, so for these stores the file names pass through the
driver in batches. File contents are still read on the executors, except for files that the readers cannot handle.
"""

from __future__ import annotations

import math
import uuid
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from plumbline.runtime import (
    checkpoint,
    run_in_parallel,
    new_work_dir,
    create_small_dataframe,
)
from plumbline.sources import files
from plumbline.sources.landing import EMPTY, NOT_FOUND, SOURCE_FILE_COLUMNS, UNREADABLE

NAMES_PER_BATCH = 100_000

_LOOKUP_THREADS = 16
_LISTING_SCHEMA = "source_url string, relative_path string"
_FETCH_PLAN_SCHEMA = """file_name string, source_name string, source_url string,
    path string, location string, reason string, error string"""


def files_below(spark: SparkSession, url: str) -> DataFrame:
    """Recursively list the `source_url` and `relative_path` of every file under a directory."""
    paths = files.walk(spark, unquote(url))
    batch_dfs = [create_small_dataframe(spark, [], _LISTING_SCHEMA)]
    while batch := list(islice(paths, NAMES_PER_BATCH)):
        batch_dfs.append(
            checkpoint(
                create_small_dataframe(
                    spark,
                    [(f"{url}/{quote(path)}", path) for path in batch],
                    _LISTING_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, batch_dfs)


def fetch(
    offers: DataFrame, count: int, largest_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `count` source files into those with their `content` or failure, and those with a copy's `location`.

    Spark's readers skip names that start with an underscore or a dot, and load each file as a single value. Such
    hidden files, and files larger than `largest_bytes`, are copied to the shared work directory if tasks can read it.
    """
    num_batches = math.ceil(count / NAMES_PER_BATCH)
    batch_no_col = pmod(xxhash64("file_name"), lit(num_batches))
    scanned_dfs = []
    copied_dfs = []
    for batch_no in range(num_batches):
        plan_df, paths = _plan_fetch(
            offers.sparkSession,
            offers.filter(batch_no_col == batch_no).collect(),
            largest_bytes,
        )
        scanned_dfs.append(checkpoint(_read_planned_files(plan_df, paths)))
        copied_dfs.append(
            checkpoint(
                plan_df.filter("location IS NOT NULL").select(
                    *SOURCE_FILE_COLUMNS, "location"
                )
            )
        )
    return reduce(DataFrame.union, scanned_dfs), reduce(DataFrame.union, copied_dfs)


def _plan_fetch(
    spark: SparkSession, offers: list[Row], largest_bytes: int
) -> tuple[DataFrame, list[str]]:
    """Return the fetch plan and the paths to scan.

    Each URL is checked first, because Spark fails on missing files and skips empty ones.
    """
    stores = files.get_task_stores(spark)
    work_dir = new_work_dir(spark)

    def plan_file(source_url: str) -> tuple:
        try:
            path, size = files.readable(spark, unquote(stores.url(source_url)))
            if not size:
                return None, None, EMPTY, None
            if size <= largest_bytes and not path.rpartition("/")[2].startswith(
                ("_", ".")
            ):
                return path, None, None, None
            if not stores.reaches(work_dir):
                raise OSError(
                    "Spark's readers refuse this name or size, and tasks cannot open the shared folder."
                )
            return (
                None,
                files.copy(spark, path, f"{work_dir}/{uuid.uuid4().hex}"),
                None,
                None,
            )
        except OSError as error:
            return (
                None,
                None,
                NOT_FOUND if isinstance(error, FileNotFoundError) else UNREADABLE,
                str(error),
            )

    def plan_chunk(chunk: list[Row]) -> list[tuple]:
        return [(*row, *plan_file(row.source_url)) for row in chunk]

    lookups = [
        partial(plan_chunk, offers[i::_LOOKUP_THREADS]) for i in range(_LOOKUP_THREADS)
    ]
    entries = [
        entry
        for result in run_in_parallel(spark, lookups, _LOOKUP_THREADS)
        for entry in result
    ]
    return create_small_dataframe(spark, entries, _FETCH_PLAN_SCHEMA), sorted(
        {path for *_, path, _, _, _ in entries if path}
    )


def _read_planned_files(plan_df: DataFrame, paths: list[str]) -> DataFrame:
    failed_df = plan_df.filter("reason IS NOT NULL").selectExpr(
        *SOURCE_FILE_COLUMNS, "reason", "error", "binary(NULL) AS content"
    )
    if not paths:
        return failed_df
    reader = plan_df.sparkSession.read.format("binaryFile").options(
        ignoreMissingFiles=True, ignoreCorruptFiles=True
    )
    contents_df = reader.load([files.escape_glob(path) for path in paths])
    return (
        contents_df.join(broadcast(plan_df), "path")
        .select(failed_df.columns)
        .union(failed_df)
    )
