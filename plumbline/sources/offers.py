"""Source file discovery from a directory or a list of URLs, with a unique name for each file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    try_url_decode,
    when,
)

from plumbline.errors import ArtifactError
from plumbline.runtime import (
    checkpoint,
    flat_map_rows,
    create_small_dataframe,
    task_count,
)
from plumbline.sources import files, hadoop_stores
from plumbline.sources.landing import SOURCE_FILE_COLUMNS
from plumbline.sources.stores import URL_SCHEME_PATTERN, HTTP_URL_PATTERN

_DIR_ENTRY_SCHEMA = "source_url string, relative_path string, is_folder boolean"


def list_source_files(
    spark: SparkSession, source_dir: str, source_name: str
) -> DataFrame:
    """Return one row, including `relative_path`, for each file under `source_dir`, regardless of name or size.

    Only Hadoop's `_SUCCESS` markers and `.crc` files are excluded. Unlistable subdirectories and directory symlinks
    are returned as files so that they are reported as failures. Listing runs breadth-first on the executors; file
    names only pass through the driver if the executors have no client for the store.
    """
    stores = files.get_task_stores(spark)
    url = stores.url(source_dir).rstrip("/")
    if not (files.exists(spark, unquote(url)) and files.is_folder(spark, unquote(url))):
        raise ArtifactError(f"No folder of files was found at {source_dir}.")
    list_files = (
        _list_files_recursively if stores.reaches(url) else hadoop_stores.files_below
    )
    basename = substring_index("relative_path", "/", -1)
    files_df = list_files(spark, url).filter(
        (basename != "_SUCCESS") & ~basename.endswith(".crc")
    )
    return add_unique_file_name(
        files_df.withColumn("source_name", lit(source_name))
    ).select(*SOURCE_FILE_COLUMNS, "relative_path")


def source_files_from_urls(
    spark: SparkSession, urls: Sequence[str], source_name: str
) -> DataFrame:
    """Return one row per source file, deduplicating repeated and equivalent URLs."""
    urls_df = create_small_dataframe(
        spark,
        [(source_name, url) for url in urls],
        "source_name string, source_url string",
    )
    return (
        add_unique_file_name(urls_df)
        .groupBy("file_name", "source_name")
        .agg(F.min("source_url").alias("source_url"))
    )


def add_unique_file_name(df: DataFrame) -> DataFrame:
    """Add a unique `file_name` column built from a hash of `source_url` and its basename.

    A plain path and its equivalent `file:` URL get the same name.
    """
    url = col("source_url")
    decoded_url = try_url_decode(replace(url, lit("+"), lit("%2B")))
    # Invalid UTF-8 bytes all decode to the same replacement character, which would cause name collisions.
    should_decode = (
        url.rlike(URL_SCHEME_PATTERN)
        & ~url.rlike(HTTP_URL_PATTERN)
        & ~decoded_url.contains("\N{REPLACEMENT CHARACTER}")
    )
    normalized_url = when(
        should_decode, regexp_replace(decoded_url, "^file:/+", "/")
    ).otherwise(url)
    path = when(
        url.rlike(HTTP_URL_PATTERN), regexp_extract(url, "^[^?#]*", 0)
    ).otherwise(normalized_url)
    file_name = concat_ws(
        "-", left(sha2(normalized_url, 256), lit(20)), substring_index(path, "/", -1)
    )
    return df.withColumn("file_name", file_name)


def _list_files_recursively(spark: SparkSession, url: str) -> DataFrame:
    stores = files.get_task_stores(spark)

    def list_children(parent: dict) -> Iterator[dict]:
        try:
            for name, is_folder in stores.entries(parent["source_url"]):
                path = f"{parent['relative_path']}/{name.decode(errors='backslashreplace')}".removeprefix(
                    "/"
                )
                child_url = f"{parent['source_url']}/{quote(name)}"
                yield {
                    "source_url": child_url,
                    "relative_path": path,
                    "is_folder": is_folder,
                }
        except (OSError, pa.ArrowException):
            yield parent | {"is_folder": False}

    level_dfs = [create_small_dataframe(spark, [(url, "", True)], _DIR_ENTRY_SCHEMA)]
    dir_count = 1
    while dir_count:
        dirs_df = (
            level_dfs[-1]
            .filter("is_folder")
            .repartition(task_count(spark, dir_count, 50, 1_000), "source_url")
        )
        level_dfs.append(
            checkpoint(flat_map_rows(dirs_df, list_children, _DIR_ENTRY_SCHEMA))
        )
        dir_count = level_dfs[-1].filter("is_folder").count()
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
