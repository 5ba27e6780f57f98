"""Multipart storage for landed files that are too large for a single column value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import StructType

from plumbline.operators.lookup import join_lookup
from plumbline.runtime import checkpoint
from plumbline.sources import files
from plumbline.sources.loads import LOAD_NO, AppendTable

COPY_KEY_COLUMNS = ["file_path", LOAD_NO]

_PARTS_SCHEMA = """file_name string, source_name string, source_url string, file_path string, reason string, error string,
    part_no int, is_last boolean, content binary"""


class LargeFileStore:
    """Store for the parts of large files, with one Parquet file per part.

    A copy, identified by `COPY_KEY_COLUMNS`, is only valid once the parent `FileStore` lists it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(
            spark, path, StructType.fromDDL(_PARTS_SCHEMA), rows_per_file=1
        )

    def exist(self) -> bool:
        """Return whether any parts have ever been written."""
        return bool(self._table.loads())

    def write(self, parts_df: DataFrame, load_no: int) -> DataFrame:
        """Write fetched parts and return each file's stored size and hash, or its failure `reason` and `error`.

        If any part of a file failed, all of that file's parts are discarded.
        """
        file_columns = ["file_name", "source_name", "source_url", *COPY_KEY_COLUMNS]
        columns = self._table.schema.names
        self._table.write(parts_df.select(columns), load_no)
        failure = F.min(when(isnotnull("reason"), struct("reason", "error"))).alias(
            "failure"
        )
        results_df = checkpoint(
            self._table.read([load_no])
            .groupBy(file_columns)
            .agg(failure)
            .select(*file_columns, "failure.*")
        )
        valid_df = results_df.filter("reason IS NULL").select(COPY_KEY_COLUMNS)
        if not results_df.filter("reason IS NOT NULL").isEmpty():
            self._table.write(checkpoint(self.parts(valid_df).select(columns)), load_no)
        return results_df.join(self.measured(valid_df), COPY_KEY_COLUMNS, "left").drop(
            LOAD_NO
        )

    def parts(self, copies_df: DataFrame) -> DataFrame:
        """Return the parts of the given copies, each with its `part_no`, `content` and Parquet path (`kept_in`)."""
        stored_df = self._table.read().withColumn("kept_in", col("_metadata.file_path"))
        return join_lookup(
            stored_df, copies_df.select(COPY_KEY_COLUMNS), COPY_KEY_COLUMNS, how="semi"
        )

    def measured(self, copies_df: DataFrame) -> DataFrame:
        """Compute `size_bytes` and `sha256` from the stored bytes of each copy in `copies_df` that has all its parts.

        SHA-256 is sequential, so a single task streams each file one part at a time. Only the part paths are
        shuffled, unless tasks have no client for the store.
        """
        spark = self._table.spark
        stores = files.get_task_stores(spark)
        tasks_can_read = stores.reaches(self._table.path)

        def read_content(part: dict) -> bytes | pa.Buffer:
            if not tasks_can_read:
                return part["content"]
            with stores.open(part["kept_in"]) as stream:
                return (
                    pq.ParquetFile(stream)
                    .read(["content"], use_threads=False)["content"][0]
                    .as_buffer()
                )

        def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sorted_parts = (part for batch in batches for part in batch.to_pylist())
            for copy_key, parts in groupby(sorted_parts, itemgetter(*COPY_KEY_COLUMNS)):
                digest, size, num_parts = hashlib.sha256(), 0, 0
                for part in parts:
                    digest.update(content := read_content(part))
                    size, num_parts = size + len(content), num_parts + 1
                    if part["is_last"] and part["part_no"] + 1 == num_parts:
                        values = [
                            [value] for value in (*copy_key, size, digest.hexdigest())
                        ]
                        yield pa.record_batch(
                            values, [*COPY_KEY_COLUMNS, "size_bytes", "sha256"]
                        )

        parts_df = self.parts(copies_df).select(
            *COPY_KEY_COLUMNS,
            "part_no",
            "is_last",
            "kept_in" if tasks_can_read else "content",
        )
        partitioned_df = parts_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *COPY_KEY_COLUMNS
        )
        schema = f"file_path string, {LOAD_NO} long, size_bytes long, sha256 string"
        return checkpoint(
            partitioned_df.sortWithinPartitions(
                *COPY_KEY_COLUMNS, "part_no"
            ).mapInArrow(hash_files, schema)
        )
