"""Incrementally loaded Parquet tables that remain readable if a job fails partway through a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import LongType, StructField, StructType

from plumbline.operators.ordering import latest_per_key
from plumbline.runtime import create_small_dataframe
from plumbline.sources import files
from plumbline.sources.tables import create_overwrite_writer

LOAD_NO = "load_no"


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by load number. A load is committed once Spark writes its `_SUCCESS` marker.

    Writes are idempotent: reusing a load number overwrites that partition, so retries create no duplicates.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rows_per_file: int | None = None

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        markers = files.find(self.spark, self.path, f"{LOAD_NO}=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{LOAD_NO}=")) for marker in markers
        )

    def next_load(self) -> int:
        """Return the number after the last committed load, which reuses the number of an interrupted load."""
        return max(self.loads(), default=0) + 1

    def write(self, df: DataFrame, load_no: int, folders: Sequence[str] = ()) -> None:
        """Write one load, partitioned by the columns named in `folders`."""
        path = f"{self.path}/{LOAD_NO}={load_no}"
        create_overwrite_writer(df, path, self.rows_per_file).partitionBy(
            *folders
        ).parquet(path)

    def read(self, load_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default, including the `load_no` column."""
        schema = StructType([*self.schema, StructField(LOAD_NO, LongType())])
        paths = [
            f"{self.path}/{LOAD_NO}={load_no}"
            for load_no in (self.loads() if load_nos is None else load_nos)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row per `key`, ordered by `newest_by` and then load number.

    An upsert writes only the incoming rows, so its cost is independent of table size. A snapshot of the
    current rows is written every `snapshot_every` upserts to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    newest_by: Sequence[str] = ()
    snapshot_every: int = 32

    def upsert(self, df: DataFrame, load_no: int | None = None) -> None:
        """Upsert `df` into the table. Streams pass their batch ID as `load_no` to make replays idempotent."""
        changes = self._part("changes")
        load_no = changes.next_load() if load_no is None else load_no
        changes.write(df, load_no)
        if (load_no + 1) % self.snapshot_every == 0 and load_no not in self._part(
            "snapshots"
        ).loads():
            self._part("snapshots").write(self.read(), load_no)

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent upserts."""
        snapshots = self._part("snapshots")
        changes = self._part("changes")
        base_loads = snapshots.loads()[-1:]
        new_loads = [
            load_no
            for load_no in changes.loads()
            if not base_loads or load_no > base_loads[0]
        ]
        versions_df = (
            changes.read(new_loads).unionByName(snapshots.read(base_loads))
            if base_loads
            else changes.read(new_loads)
        )
        return latest_per_key(
            versions_df, self.key, struct(*self.newest_by, LOAD_NO)
        ).drop(LOAD_NO)

    def _part(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}", self.schema)
