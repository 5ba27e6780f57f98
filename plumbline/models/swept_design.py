"""A least-squares design with too many cells to collect, but few enough levels to broadcast a per-level matrix.

Per-cell matrices are represented implicitly, as a checkpointed table plus the indicators times a weight matrix.
Solver updates therefore only change those weights, and each iteration takes a single pass over the cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.products import (
    unpack_cell_blocks,
    compute_level_sums,
    packed_cells,
    compute_r_factor,
)
from plumbline.operators.levels import LevelTable, value_columns
from plumbline.runtime import as_tuples, checkpoint
from plumbline.settings import Features

if TYPE_CHECKING:
    from plumbline.models.designs import DistributedDesign

_BLOCK_SCHEMA = "roots binary, members binary, values binary"


class CellMatrix(NamedTuple):
    """An implicit matrix: the values in `blocks` (if any) - `mean` + the centred, scaled indicators @ `weights`."""

    blocks: DataFrame | None
    mean: np.ndarray
    weights: np.ndarray


class SweptDesign:
    """A design that holds per-level matrices as arrays and per-cell matrices as `CellMatrix`.

    See `LocalDesign` for the method documentation.
    """

    def __init__(self, design: DistributedDesign, features: Features) -> None:
        cells_df = design.cells
        self._spark = design.cells.sparkSession
        self._features = features
        self.rows = design.rows
        self.means = design.means
        self.within_cells = design.within_cells
        level_rows = sorted(as_tuples(design.levels.toArrow()))
        self._levels = [row[:2] for row in level_rows]
        self.level_count = len(level_rows)
        self._shares, self._scales = (
            np.array([row[i] for row in level_rows]).reshape(-1, 1) for i in (2, 3)
        )
        self.largest_level_square = (self._scales**2 * self._shares * self.rows).max(
            initial=0
        )

        level_lookup = LevelTable.of_entries(
            self._spark, [(*level, i) for i, level in enumerate(self._levels)], features
        )
        level_indices = (
            F.array(*value_columns(features)).cast("array<long>").alias("members")
        )
        blocks = (
            level_lookup.join(cells_df, features)
            .select("root", level_indices, "values")
            .mapInArrow(packed_cells, _BLOCK_SCHEMA)
        )
        self.cell_means = self._stored(blocks, len(self.means))

    def centred(self, cell_matrix: CellMatrix) -> CellMatrix:
        return cell_matrix

    def to_cells(self, level_matrix: np.ndarray) -> CellMatrix:
        return CellMatrix(None, np.zeros(level_matrix.shape[1]), level_matrix)

    def to_levels(self, cell_matrix: CellMatrix) -> np.ndarray:
        return self._sums(cell_matrix)[0]

    def sweep(
        self, residual: CellMatrix, cell_direction: CellMatrix
    ) -> tuple[np.ndarray, Callable]:
        """Return the squared column norms of `cell_direction` and a function giving the gradient after a step.

        The gradient is linear in the step size, so one pass computes both of its terms before the step is known.
        """
        stacked = CellMatrix(
            residual.blocks,
            *(np.hstack(pair) for pair in zip(residual[1:], cell_direction[1:])),
        )
        level_sums, _, sq_norms = self._sums(stacked)
        residual_term, direction_term = np.hsplit(level_sums, 2)
        return (
            np.split(sq_norms, 2)[1],
            lambda step, updated_residual: residual_term - step * direction_term,
        )

    def mixed(
        self, matrix: CellMatrix | np.ndarray, multiplier: np.ndarray
    ) -> CellMatrix | np.ndarray:
        if isinstance(matrix, np.ndarray):
            return matrix @ multiplier

        def multiply_blocks(blocks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for sqrt_counts, level_indices, values in blocks:
                arrays = {
                    "roots": sqrt_counts,
                    "members": level_indices,
                    "values": values @ multiplier,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        return self._stored(
            self._over_blocks(matrix, multiply_blocks, _BLOCK_SCHEMA),
            multiplier.shape[1],
        )

    def plus(
        self,
        matrix: CellMatrix | np.ndarray,
        factors: np.ndarray,
        other: CellMatrix | np.ndarray,
    ) -> CellMatrix | np.ndarray:
        if isinstance(matrix, np.ndarray):
            return matrix + factors * other
        return matrix._replace(weights=matrix.weights + factors * other.weights)

    def squares(self, level_matrix: np.ndarray) -> np.ndarray:
        return np.square(level_matrix).sum(axis=0)

    def triangle(self, matrix: CellMatrix | np.ndarray) -> np.ndarray:
        if isinstance(matrix, np.ndarray):
            return np.linalg.qr(matrix, mode="r")
        column_names = [f"c{i}" for i in range(len(matrix.mean))]

        def to_record_batches(blocks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(values.T), column_names) for _, _, values in blocks
            )

        return compute_r_factor(
            self._over_blocks(
                matrix,
                to_record_batches,
                ", ".join(f"{name} double" for name in column_names),
            )
        )

    def level_weights(self, level_matrix: np.ndarray) -> tuple[LevelTable, float]:
        weights = (self._scales * level_matrix)[:, 0]
        entries = [
            (*level, weight) for level, weight in zip(self._levels, weights.tolist())
        ]
        return LevelTable.of_entries(self._spark, entries, self._features), float(
            weights @ self._shares[:, 0]
        )

    def _stored(self, blocks: DataFrame, width: int) -> CellMatrix:
        uncentred = CellMatrix(
            checkpoint(blocks), np.zeros(width), np.zeros((self.level_count, width))
        )
        return uncentred._replace(mean=self._sums(uncentred)[1] / self.rows)

    def _sums(
        self, cell_matrix: CellMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the transposed indicators times the matrix, and each column's sum and sum of squares, in one pass."""
        num_levels = self.level_count
        column_names = [f"c{i}" for i in range(len(cell_matrix.mean))]
        schema = ", ".join(["line long", *(f"{name} double" for name in column_names)])
        partial_sums_df = self._over_blocks(
            cell_matrix,
            lambda blocks: compute_level_sums(blocks, num_levels, column_names),
            schema,
        )
        row_indices, *columns = (
            column.to_numpy()
            for column in partial_sums_df.groupBy("line")
            .sum(*column_names)
            .toArrow()
            .columns
        )
        sums = np.zeros((num_levels + 2, len(column_names)))
        sums[row_indices] = np.column_stack(columns)
        return (
            self._scales * (sums[:num_levels] - self._shares * sums[num_levels]),
            sums[num_levels],
            sums[num_levels + 1],
        )

    def _over_blocks(
        self, cell_matrix: CellMatrix, func: Callable, schema: str
    ) -> DataFrame:
        """Apply `func` to each partition's blocks of (square roots of row counts, level indices, matrix values)."""
        scaled_weights = self._scales * cell_matrix.weights
        broadcast_weights = self._spark.sparkContext.broadcast(scaled_weights)
        mean = cell_matrix.mean + self._shares[:, 0] @ scaled_weights
        return cell_matrix.blocks.mapInArrow(
            lambda batches: func(
                unpack_cell_blocks(batches, broadcast_weights.value, mean)
            ),
            schema,
        )
