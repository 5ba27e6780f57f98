"""Distributed lookup tables of fitted values per categorical level, for features of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from plumbline.errors import ArtifactError
from plumbline.operators.inputs import categorical_input_columns
from plumbline.operators.lookup import join_lookup
from plumbline.runtime import checkpoint, create_small_dataframe
from plumbline.settings import Features
from plumbline.sources import files
from plumbline.sources.tables import write_table

_SCHEMA = "position int, level string, value double"
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class LevelTable:
    """A lookup table of (`position`, `level`, `value`) rows, with each feature's level count and the estimated size."""

    rows: DataFrame
    counts: Sequence[int]
    size_bytes: int

    @classmethod
    def of_rows(cls, df: DataFrame, features: Features) -> LevelTable:
        """Build a table from a DataFrame, checkpointing it and computing its level counts and size."""
        df = checkpoint(df.selectExpr("int(position)", "level", "double(value)"))
        stats = df.groupBy("position").agg(
            F.count("*"), F.sum(octet_length("level") + _ROW_OVERHEAD_BYTES)
        )
        stats_by_position = {
            position: (count, size) for position, count, size in stats.collect()
        }
        counts = [
            stats_by_position.get(position, (0, 0))[0]
            for position in range(len(features.categorical))
        ]
        return cls(df, counts, sum(size for _, size in stats_by_position.values()))

    @classmethod
    def of_entries(
        cls, spark: SparkSession, entries: Sequence[tuple], features: Features
    ) -> LevelTable:
        """Build a table from in-memory (position, level, value) tuples."""
        counts = [
            sum(entry[0] == position for entry in entries)
            for position in range(len(features.categorical))
        ]
        size_bytes = sum(
            len(level.encode()) + _ROW_OVERHEAD_BYTES for _, level, _ in entries
        )
        return cls(create_small_dataframe(spark, entries, _SCHEMA), counts, size_bytes)

    def join(self, inputs: DataFrame, features: Features) -> DataFrame:
        """Add `value_columns`, null for unseen levels. Uses a salted join if the table is too large to broadcast."""
        return join_level_tables([self], inputs, features)

    def save(self, directory: str) -> dict[str, Any]:
        """Write the rows as Parquet and return the metadata that `load` requires."""
        write_table(
            self.rows.coalesce(1 + self.size_bytes // 2**28), f"{directory}/levels"
        )
        return {"counts": list(self.counts), "size_bytes": self.size_bytes}

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, metadata: dict[str, Any]
    ) -> LevelTable:
        """Load a table written by `save`."""
        if not files.exists(spark, f"{directory}/levels"):
            raise ArtifactError(f"The model's levels were not found in {directory}.")
        return cls(
            spark.read.schema(_SCHEMA).parquet(f"{directory}/levels"), **metadata
        )


def value_columns(features: Features) -> list[str]:
    """Return the names of the value columns added by a level table join, in feature order."""
    return [f"{name}_value" for name in categorical_input_columns(features)]


def join_level_tables(
    tables: Sequence[LevelTable],
    inputs: DataFrame,
    features: Features,
    index_column: str = "",
) -> DataFrame:
    """Join as in `LevelTable.join`, using `index_column` to select one of `tables` for each row."""
    index_keys = [index_column] if len(tables) > 1 else []
    salt_columns = inputs.columns
    indexed_tables = (
        table.rows.select("*", *(lit(index).alias(name) for name in index_keys))
        for index, table in enumerate(tables)
    )
    entries = reduce(DataFrame.union, indexed_tables)
    size_bytes = sum(table.size_bytes for table in tables)
    for position, (level_column, value_column) in enumerate(
        zip(categorical_input_columns(features), value_columns(features))
    ):
        lookup = entries.filter(col("position") == position).selectExpr(
            *index_keys, f"level AS {level_column}", f"value AS {value_column}"
        )
        inputs = join_lookup(
            inputs,
            lookup,
            [*index_keys, level_column],
            salt_columns,
            how="left",
            lookup_bytes=size_bytes,
        )
    return inputs
