"""Spark session utilities for checkpoints, scratch directories, concurrent jobs and small driver-side tables."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.errors import DataError, SettingsError

_ROW_BYTES, _BATCH_BYTES = 2**10, 2**23
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORT_BATCH = "2m"
# Per-session stack of the batch limits saved by active `short_arrow_batches` contexts. The first is the original value.
_SAVED_LIMITS: dict[SparkSession, list[str | None]] = {}
_LIMITS_LOCK = threading.Lock()


def create_local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Create a local-mode Spark session for tests and experiments."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("plumbline")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", 1000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plumbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory. Inside a `scratch_space`, it is deleted when that exits."""
    return f"{_SCRATCH_DIR.get() or get_checkpoint_dir(spark).rstrip('/')}/plumbline-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a parent directory for all work directories allocated in the block and delete it on exit, even on error.

    Output that must outlive the block has to be written to a path allocated outside it.
    """
    scratch_dir = new_work_dir(spark)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield
    finally:
        _SCRATCH_DIR.reset(token)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    # `toDF` assigns new attribute IDs to the columns; without them, a join back to `rows` can fail to resolve.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` and delete the checkpoint files on exit instead of waiting for garbage collection."""
    spark = rows.sparkSession
    checkpointed_df = checkpoint(rows)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the current executors, in bytes."""
    statuses = spark._jsc.sc().getExecutorMemoryStatus().values().toList()
    return sum(statuses.apply(i)._1() for i in range(statuses.size()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across jobs and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches sent to Python at a few megabytes so large values don't make every task reallocate big buffers.

    The session's original limit is restored when the last concurrent context exits.
    """
    with _LIMITS_LOCK:
        limit_stack = _SAVED_LIMITS.setdefault(spark, [])
        limit_stack.append(spark.conf.get(_BATCH_LIMIT, None))
        spark.conf.set(_BATCH_LIMIT, _SHORT_BATCH)
    try:
        yield
    finally:
        with _LIMITS_LOCK:
            previous_limit = limit_stack.pop()
            if not limit_stack:
                del _SAVED_LIMITS[spark]
            if previous_limit is None:
                spark.conf.unset(_BATCH_LIMIT)
            else:
                spark.conf.set(_BATCH_LIMIT, previous_limit)


def run_in_parallel(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order. Exceptions propagate."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(partial(copy_context().run, job))
            )
            for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def source_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources behind `rows` from plan statistics, without triggering a Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def task_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int = 1_000_000
) -> int:
    """Return the task count for `rows` rows: one per core, adjusted to target `min_rows` to `max_rows` rows per task."""
    return max(
        math.ceil(rows / max_rows),
        min(spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows)),
        1,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or fitted parameters via Arrow, so its size is known and reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(spark_schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows with `func` on the executors. Intended for I/O-bound work.

    Fields missing from an output row are null. Output is batched by estimated size, so batches stay small even with
    large `content` values.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        ):
            buffer.append(record)
            buffered_bytes += len(record.get("content") or b"") + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, spark_schema)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[tuple]:
    """Collect a small DataFrame, such as a vocabulary. Raise `DataError` rather than truncate if it exceeds `limit` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise DataError(f"There are more than {limit:,} {description}.")
    return as_tuples(table)


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))
