"""Design matrices for a reduced least-squares problem, collected to the driver if small and distributed otherwise.

All implementations provide the same operations on tall-and-skinny matrices, which have one row per cell or per
categorical level and only a few columns. Each cell's row is weighted by the square root of its row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    when,
)

from plumbline.errors import TooFewRowsError
from plumbline.functions.products import to_matrix, compute_r_factor
from plumbline.models.reduced_rows import dense_columns
from plumbline.models.swept_design import SweptDesign
from plumbline.operators import lookup
from plumbline.operators.inputs import categorical_input_columns
from plumbline.operators.levels import LevelTable
from plumbline.operators.lookup import join_lookup
from plumbline.runtime import checkpoint
from plumbline.settings import Features

# A model's reduced table is collected to the driver if it has at most this many rows. The fit is the same either way.
FETCHED_ROWS = 500_000


class LocalDesign:
    """A design that holds tall matrices as NumPy arrays on the driver."""

    def __init__(
        self,
        spark: SparkSession,
        reduced: pa.Table,
        features: Features,
        scale_levels: bool,
    ) -> None:
        self._spark = spark
        self._features = features
        dense_cols = dense_columns(features)
        cells = reduced.filter(pc.field("rows") > 0)
        cell_counts = cells["rows"].to_numpy()
        self.rows = _require_min_rows(cell_counts.sum())
        self.within_cells = to_matrix(reduced.filter(pc.field("rows") == 0), dense_cols)
        references = to_matrix(cells, dense_cols)
        shifted = (
            references
            - references[0]
            + to_matrix(cells, [f"{name}_offset" for name in dense_cols])
        )
        self._roots = np.sqrt(cell_counts)[:, None]
        self.means, self.cell_means = references[
            0
        ] + cell_counts @ shifted / self.rows, self.centred(self._roots * shifted)

        self._levels, self._members = [], []
        for position, name in enumerate(categorical_input_columns(features)):
            encoded = cells[name].combine_chunks().dictionary_encode()
            self._members.append(encoded.indices.to_numpy() + len(self._levels))
            self._levels += [
                (position, level) for level in encoded.dictionary.to_pylist()
            ]
        self.level_count = len(self._levels)
        self._shares = self._sums_by_level(cell_counts[:, None]) / self.rows
        stddevs = np.sqrt(self._shares * (1 - self._shares))
        self._scales = (stddevs > 0) / np.where(
            scale_levels & (stddevs > 0), stddevs, 1
        )
        self.largest_level_square = (self._scales**2 * self._shares * self.rows).max(
            initial=0
        )

    def centred(self, by_cell: np.ndarray) -> np.ndarray:
        """Centre each column on its mean, weighted by cell row count."""
        return by_cell - self._roots * (self._roots.T @ by_cell / self.rows)

    def to_cells(self, by_level: np.ndarray) -> np.ndarray:
        """Multiply the scaled indicator matrix by `by_level`."""
        scaled = self._scales * by_level
        return self._roots * sum(
            (scaled[level_ids] for level_ids in self._members),
            np.zeros(by_level.shape[1]),
        )

    def to_levels(self, by_cell: np.ndarray) -> np.ndarray:
        """Multiply the transpose of the scaled indicator matrix by `by_cell`."""
        return self._scales * self._sums_by_level(self._roots * by_cell)

    def sweep(
        self, residual: np.ndarray, image: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return `squares(image)` and a callback that computes `to_levels` of the residual after a step along `image`."""
        return self.squares(image), lambda step, updated_residual: self.to_levels(
            updated_residual
        )

    def mixed(self, matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Multiply a tall matrix by a small coefficient matrix."""
        return matrix @ coefficients

    def plus(
        self, matrix: np.ndarray, factors: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        """Add `other` to `matrix`, scaling each column of `other` by its factor."""
        return matrix + factors * other

    def squares(self, matrix: np.ndarray) -> np.ndarray:
        """Return the sum of squares of each column."""
        return np.square(matrix).sum(axis=0)

    def triangle(self, matrix: np.ndarray) -> np.ndarray:
        """Return the R factor of the QR decomposition."""
        return np.linalg.qr(matrix, mode="r")

    def level_weights(self, by_level: np.ndarray) -> tuple[LevelTable, float]:
        """Convert the first column to weights for the unscaled indicators; also return their mean contribution per row."""
        weights = (self._scales * by_level)[:, 0]
        entries = [
            (*level, weight) for level, weight in zip(self._levels, weights.tolist())
        ]
        return LevelTable.of_entries(self._spark, entries, self._features), float(
            weights @ self._shares[:, 0]
        )

    def _sums_by_level(self, by_cell: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.level_count, by_cell.shape[1]))
        for level_ids in self._members:
            sums += np.column_stack(
                [
                    np.bincount(level_ids, column, self.level_count)
                    for column in by_cell.T
                ]
            )
        return sums


class DistributedDesign:
    """A design that holds tall matrices as DataFrames of a `key` and value columns. See `LocalDesign` for the methods."""

    def __init__(
        self, reduced: DataFrame, features: Features, scale_levels: bool
    ) -> None:
        self._features = features
        dense_cols = dense_columns(features)
        cells_df = checkpoint(
            reduced.filter("rows > 0").withColumn("key", monotonically_increasing_id())
        )
        self.rows = _require_min_rows(cells_df.agg(F.sum("rows")).first()[0] or 0)
        self.within_cells = self.triangle(
            _to_tall_matrix(reduced.filter("rows = 0"), lit(0), map(col, dense_cols))
        )
        reference = cells_df.first()
        shifted = [
            col(name) - reference[name] + col(f"{name}_offset") for name in dense_cols
        ]
        shifted_means = cells_df.agg(
            *(F.sum(col("rows") * column) / self.rows for column in shifted)
        ).first()
        self.means = np.add([reference[name] for name in dense_cols], shifted_means)
        centred_values = array(
            *(
                sqrt("rows") * (column - mean)
                for column, mean in zip(shifted, shifted_means)
            )
        )
        self.cells = cells_df.select(
            *categorical_input_columns(features),
            sqrt("rows").alias("root"),
            centred_values.alias("values"),
        )
        cell_key = struct("key", sqrt("rows").alias("root"))
        self.cell_means = self.centred(
            _to_tall_matrix(
                cells_df, cell_key, (sqrt("rows") * column for column in shifted)
            )
        )

        levels = array(*categorical_input_columns(features)).cast("array<string>")
        cell_levels_df = cells_df.select(
            cell_key.alias("cell"),
            "rows",
            posexplode(levels).alias("position", "level"),
        )
        self._members = cell_levels_df.select(
            "cell", "rows", struct("position", "level").alias("name")
        )
        share = F.sum("rows") / self.rows
        scale = when(
            share < 1, 1 / sqrt(share * (1 - share)) if scale_levels else lit(1.0)
        ).otherwise(0.0)
        self._level = struct("name", share.alias("share"), scale.alias("scale")).alias(
            "key"
        )
        self.levels = (
            self._members.groupBy("name")
            .agg(self._level)
            .select("name.*", "key.share", "key.scale")
        )
        self.level_count, self.largest_level_square, self.level_bytes = (
            self.levels.selectExpr(
                "count(*)",
                f"ifnull(max(scale * scale * share * {self.rows}), 0)",
                f"ifnull(sum(octet_length(level) + {2 * 8 * len(dense_cols)}), 0)",
            ).first()
        )

    sweep = LocalDesign.sweep

    def centred(self, by_cell: DataFrame) -> DataFrame:
        sqrt_count = col("key.root")
        columns = _value_columns(by_cell)
        means = by_cell.agg(
            *(F.sum(sqrt_count * column) / self.rows for column in columns)
        ).first()
        return _to_tall_matrix(
            by_cell,
            col("key"),
            (column - sqrt_count * mean for column, mean in zip(columns, means)),
        )

    def to_cells(self, by_level: DataFrame) -> DataFrame:
        lookup_df = by_level.withColumn("name", col("key.name"))
        joined_df = join_lookup(
            self._members,
            lookup_df,
            ["name"],
            spread_by=["cell"],
            lookup_bytes=math.inf,
        )
        sum_exprs = (
            F.sum(col("cell.root") * col("key.scale") * column)
            for column in _value_columns(by_level)
        )
        return checkpoint(
            joined_df.groupBy("cell").agg(*sum_exprs).toDF(*by_level.columns)
        )

    def to_levels(self, by_cell: DataFrame) -> DataFrame:
        grouped = self._members.join(
            by_cell.withColumnRenamed("key", "cell"), "cell"
        ).groupBy("name")
        sums_df = grouped.agg(
            self._level,
            *(F.sum(col("cell.root") * col(c)).alias(c) for c in by_cell.columns[1:]),
        )
        return _to_tall_matrix(
            sums_df,
            col("key"),
            (col("key.scale") * column for column in _value_columns(by_cell)),
        )

    def mixed(self, matrix: DataFrame, coefficients: np.ndarray) -> DataFrame:
        sum_exprs = (
            " + ".join(f"{c} * {f!r}D" for c, f in zip(matrix.columns[1:], factors))
            for factors in coefficients.T.tolist()
        )
        return checkpoint(_to_tall_matrix(matrix, col("key"), map(expr, sum_exprs)))

    def plus(
        self, matrix: DataFrame, factors: np.ndarray, other: DataFrame
    ) -> DataFrame:
        scaled_df = _to_tall_matrix(
            other,
            col("key"),
            (column * f for column, f in zip(_value_columns(other), factors.tolist())),
        )
        return checkpoint(
            matrix.union(scaled_df).groupBy("key").sum().toDF(*matrix.columns)
        )

    def squares(self, matrix: DataFrame) -> np.ndarray:
        return np.array(
            [
                total or 0.0
                for total in matrix.agg(
                    *(F.sum(c * c) for c in _value_columns(matrix))
                ).first()
            ]
        )

    def triangle(self, matrix: DataFrame) -> np.ndarray:
        return compute_r_factor(matrix.drop("key"))

    def level_weights(self, by_level: DataFrame) -> tuple[LevelTable, float]:
        weights_df = by_level.selectExpr(
            "key.name.*", "key.share", "key.scale * c0 AS value"
        )
        mean_contribution = weights_df.agg(F.sum(col("share") * col("value"))).first()[
            0
        ]
        return LevelTable.of_rows(weights_df, self._features), mean_contribution or 0.0


Design = LocalDesign | SweptDesign | DistributedDesign


def build_designs(
    reduced: DataFrame, features: Features, scale_levels: bool, num_models: int = 1
) -> list[Design]:
    """Build one design per `model_no`. Indicators have unit variance if `scale_levels` is set and are 0/1 otherwise."""
    spark = reduced.sparkSession
    collected = reduced.limit(FETCHED_ROWS + 1).toArrow()
    if collected.num_rows <= FETCHED_ROWS:
        tables = (
            collected.filter(pc.field("model_no") == model_no)
            for model_no in range(num_models)
        )
        return [LocalDesign(spark, table, features, scale_levels) for table in tables]
    checkpointed_df = checkpoint(reduced)
    return [
        (
            LocalDesign(spark, model_df.toArrow(), features, scale_levels)
            if model_df.count() <= FETCHED_ROWS
            else _build_distributed_design(model_df, features, scale_levels)
        )
        for model_df in (
            checkpointed_df.filter(col("model_no") == model_no)
            for model_no in range(num_models)
        )
    ]


def _build_distributed_design(
    reduced: DataFrame, features: Features, scale_levels: bool
) -> Design:
    design = DistributedDesign(reduced, features, scale_levels)
    return (
        SweptDesign(design, features)
        if design.level_bytes <= lookup.BROADCAST_BYTES
        else design
    )


def _require_min_rows(rows: float) -> int:
    if rows < 2:
        raise TooFewRowsError
    return round(rows)


def _to_tall_matrix(
    rows: DataFrame, key: Column, columns: Iterable[Column]
) -> DataFrame:
    return rows.select(
        key.alias("key"), *(column.alias(f"c{i}") for i, column in enumerate(columns))
    )


def _value_columns(matrix: DataFrame) -> list[Column]:
    return [col(name) for name in matrix.columns[1:]]
