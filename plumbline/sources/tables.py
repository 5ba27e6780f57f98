"""Read and write the Parquet tables that pass data between pipeline stages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plumbline.errors import ArtifactError
from plumbline.functions.names import quoted
from plumbline.sources import files

# Always write a _SUCCESS marker and overwrite all partitions, regardless of the cluster defaults.
_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


class StoredTable(NamedTuple):
    """A DataFrame and its source path, which is referenced in stage records."""

    path: str
    rows: DataFrame

    def fills_cores(self) -> bool:
        """Return whether the scan has enough partitions to use at least half of the cores."""
        return (
            2 * self.rows.rdd.getNumPartitions()
            >= self.rows.sparkSession.sparkContext.defaultParallelism
        )

    def spread(self, *key_columns: str) -> StoredTable:
        """Repartition a small table across all cores, optionally by `key_columns`, which should form a unique key.

        The shuffle is worthwhile when per-row work is expensive. A table with enough partitions is returned unchanged.
        """
        if self.fills_cores():
            return self
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return StoredTable(
            self.path, self.rows.repartition(num_cores, *map(quoted, key_columns))
        )


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def open_parquet(spark: SparkSession, path: str) -> StoredTable:
    """Open the Parquet file or directory at `path`. Raise `ArtifactError` if it does not exist."""
    if not files.exists(spark, path):
        raise ArtifactError(f"No table was found at {path}.")
    return StoredTable(path, spark.read.parquet(path))


def open_table(spark: SparkSession, base_dir: str, name: str) -> StoredTable:
    """Open the table `<base_dir>/<name>.parquet`, which may be a single file or a directory."""
    return open_parquet(spark, table_path(base_dir, name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table `<base_dir>/<name>.parquet` as a DataFrame."""
    return open_table(spark, base_dir, name).rows


def create_overwrite_writer(
    df: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites previous Spark output at `path`. Raise `ArtifactError` if other data is there."""
    spark = df.sparkSession
    if files.exists(spark, path) and not (
        files.is_empty_folder(spark, path) or _was_written_by_spark(spark, path)
    ):
        raise ArtifactError(
            f"{path} is not an earlier output and will not be replaced."
        )
    writer = df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)
    return (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    )


def write_table(
    df: DataFrame, path: str, rows_per_file: int | None = None
) -> StoredTable:
    """Write `df` to `path`, overwriting any previous table, and return the stored table for downstream steps."""
    create_overwrite_writer(df, path, rows_per_file).parquet(path)
    return StoredTable(path, df.sparkSession.read.schema(df.schema).parquet(path))


def _was_written_by_spark(spark: SparkSession, path: str) -> bool:
    return any(
        files.exists(spark, f"{path}/{marker}") for marker in ("_SUCCESS", "_temporary")
    )
