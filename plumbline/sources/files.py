"""Utilities for any file system that Spark can access: list, check and copy files, and read and write JSON."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from plumbline.errors import ArtifactError
from plumbline.sources.stores import Stores


def get_task_stores(spark: SparkSession) -> Stores:
    """Return the `Stores` for use in tasks, resolving plain paths the same way as this session."""
    return Stores(_locate(spark, ".")[0].getWorkingDirectory().toUri().toString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an empty directory. The path must exist."""
    file_system, hadoop_path = _locate(spark, path)
    return len(file_system.listStatus(hadoop_path)) == 0


def readable(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a file's fully qualified path and size. Raise `OSError` if it cannot be opened."""
    with _translate_spark_errors():
        file_system, hadoop_path = _locate(spark, path)
        if not file_system.exists(hadoop_path):
            raise FileNotFoundError(f"There is no file at {path}.")
        status = file_system.getFileStatus(hadoop_path)
        file_system.open(hadoop_path).close()
    return status.getPath().toString(), status.getLen()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to `count` bytes from the start of a file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readNBytes(count)
    finally:
        stream.close()


def copy(spark: SparkSession, path: str, new_path: str) -> str:
    """Copy a file to `new_path`, which must not exist, and return the copy's URL. Raise `OSError` on failure."""
    with _translate_spark_errors():
        source, (target_fs, target) = _locate(spark, path), _locate(spark, new_path)
        hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop.FileUtil.copy(
            *source, target_fs, target, False, False, target_fs.getConf()
        )
        return target_fs.makeQualified(target).toUri().toString()


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative path of every file under `folder`, including hidden files."""
    file_system, hadoop_path = _locate(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        yield from (
            (f"{name}/{path}" for path in walk(spark, f"{folder}/{name}"))
            if entry.isDirectory()
            else [name]
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in `folder` that match a glob pattern, transferred from the JVM as a single string."""
    file_system, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    matches = file_system.globStatus(hadoop_path)
    hadoop = spark._jvm.org.apache.hadoop
    if not matches:
        return []
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        hadoop.fs.FileUtil.stat2Paths(matches)
    )
    return paths.mkString("\0").split("\0")


def write_json(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Write a JSON object atomically, so that readers see either the previous record or the complete new one.

    JSON does not support NaN or infinity, so fields with those values are written as null.
    """
    fields = {
        name: None if isinstance(value, float) and not math.isfinite(value) else value
        for name, value in record.items()
    }
    text = json.dumps(fields, indent=1, allow_nan=False)
    file_system, target = _locate(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target.getParent(), f"_{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, target, rename_options)


def read_json(spark: SparkSession, path: str, what: str) -> dict[str, Any]:
    """Read a JSON object. `what` describes the file in the error raised if it is missing or unreadable."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise ArtifactError(f"The {what} was not found at {path}.")
    stream = file_system.open(hadoop_path)
    try:
        record = json.loads(stream.readAllBytes())
    except (ValueError, Py4JJavaError) as error:
        raise ArtifactError(f"The {what} at {path} is unreadable.") from error
    finally:
        stream.close()
    if not isinstance(record, dict):
        raise ArtifactError(
            f"The {what} at {path} is unreadable: it is no JSON object."
        )
    return record


@contextmanager
def _translate_spark_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.toString()) from error
    except PySparkException as error:
        raise OSError(str(error)) from error


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
