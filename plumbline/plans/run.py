"""Pipeline run context: the settings and the directory where stages persist tables, models and metadata records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plumbline.errors import ArtifactError
from plumbline.runtime import run_in_parallel, new_work_dir
from plumbline.settings import RunSettings, with_overrides
from plumbline.sources import files
from plumbline.sources.tables import StoredTable, open_parquet, write_table


@dataclass(frozen=True)
class Run:
    """Context for one pipeline run. Stages share state only through `folder`, so each can run as a separate Spark application."""

    spark: SparkSession
    folder: str
    settings: RunSettings

    @classmethod
    def fresh(cls, spark: SparkSession, settings: RunSettings) -> Run:
        """Create a run in a new, empty directory in the cluster's shared scratch space."""
        return cls(spark, new_work_dir(spark), settings)

    def using(self, **overrides: Any) -> Run:
        """Return a copy with the same directory and overridden settings, e.g. `run.using(model={"name": "ridge"})`."""
        return replace(self, settings=with_overrides(self.settings, overrides))

    def path(self, name: str) -> str:
        """Return the full path of the named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def of_model(self, name: str) -> str:
        """Return the output name scoped to the configured model."""
        return f"{name}/{self.settings.model.name}"

    def write(self, name: str, df: DataFrame) -> StoredTable:
        """Write a table, overwriting any existing table with this name."""
        return write_table(df, self.path(name))

    def write_reports(
        self, report_group: str, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and write independent reports in parallel, and return the persisted DataFrames by name."""

        def write_report(name: str) -> DataFrame:
            return self.write(f"reports/{report_group}/{name}", builders[name]()).rows

        return dict(
            zip(
                builders,
                run_in_parallel(
                    self.spark, [partial(write_report, name) for name in builders]
                ),
            )
        )

    def open(self, name: str) -> StoredTable:
        """Open a table written by this run."""
        return open_parquet(self.spark, self.path(name))

    def write_record(self, name: str, **fields: Any) -> dict[str, Any]:
        """Write a stage's timestamped metadata record, overwriting any previous one."""
        record = {
            "stage": name.split("/")[0],
            "generated_at": datetime.now(UTC).isoformat(),
            **fields,
        }
        files.write_json(self.spark, self.path(record_file(name)), record)
        return record

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a stage's metadata record. The stage must already have run."""
        return files.read_json(
            self.spark, self.path(record_file(name)), f"{name} record"
        )

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return files.exists(self.spark, self.path(name))

    def require(self, *names: str) -> None:
        """Check that the named outputs exist, raising an `ArtifactError` that lists all missing ones."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise ArtifactError(
                f"The run in {self.folder} is missing: {', '.join(missing)}"
            )


def record_file(name: str) -> str:
    """Return the path of a stage's metadata record, relative to the run directory."""
    return f"records/{name}.json"
