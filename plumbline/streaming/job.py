"""Read tables as streams and write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.plans.run import Run
from plumbline.sources import files
from plumbline.sources.loads import UpsertTable
from plumbline.sources.tables import open_parquet

Result = TypeVar("Result")

# Cap the micro-batch size so that little work is lost if the job is interrupted while processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20
# Keep unbounded state in RocksDB, which spills to disk, rather than on the executor heap.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream.

    A single file with too few partitions is repartitioned across all cores. Directories may grow, so they are
    never repartitioned.
    """
    table = open_parquet(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(table.rows.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * num_cores)
    # By default, the file source ignores files with a timestamp more than a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_folder(spark, path):
        return reader.parquet(path)
    stream_df = reader.parquet(_single_file_glob(path))
    return stream_df if table.fills_cores() else stream_df.repartition(num_cores)


@dataclass(frozen=True)
class StreamJob(Generic[Result]):
    """A streaming DataFrame, its `foreachBatch` sink, and a function that reads the stored result.

    Offsets and state are checkpointed under `folder`. On restart, Spark replays the unfinished micro-batch with
    the same batch ID, and `store_batch` overwrites its earlier output for that ID. No watermark is set, so late
    data is never dropped.
    """

    folder: str
    updates: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], Result]
    state_grows: bool = False

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with the given trigger options, e.g. `processingTime="1 minute"`."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _temporary_session_options(
            self.updates.sparkSession,
            _ROCKSDB_STATE_OPTIONS if self.state_grows else {},
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self) -> Result:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def materialize_aggregate(
    run: Run,
    name: str,
    aggregate_df: DataFrame,
    key_columns: list[str],
    *,
    state_grows: bool = False,
) -> StreamJob[DataFrame]:
    """Build a job that materializes a streaming aggregate by upserting the groups updated in each micro-batch."""
    job_dir = run.path(f"streams/{name}")
    table = UpsertTable(run.spark, f"{job_dir}/table", aggregate_df.schema, key_columns)
    return StreamJob(job_dir, aggregate_df, table.upsert, table.read, state_grows)


def _single_file_glob(path: str) -> str:
    """Return a glob matching only `path`, since the streaming file source does not accept a plain file path."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"


@contextmanager
def _temporary_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session options. A streaming query copies them at startup, so they can be restored afterwards."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
