"""Least-squares and ridge solver for numeric features and sparse indicators, using one algorithm at every scale.

The indicators are first partialled out of the numeric features and the label (Frisch and Waugh, 1933). The remaining
small dense problem is solved by SVD without forming the normal equations, so a few outliers cannot swamp other rows.
Unlike MLlib's solvers, this handles collinear inputs, such as a full one-hot encoding, exactly: among equally good
fits it returns the minimum-norm solution.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from plumbline.errors import DataError
from plumbline.models.designs import Design
from plumbline.operators.levels import LevelTable

# Standardised inputs are treated as collinear if a linear combination of them has a standard deviation below this.
_ZERO_STD_THRESHOLD = 1e-11
_TOLERANCE = 1e-14


class Solution(NamedTuple):
    """Coefficients on the original feature scale, with the training row count and the solver's iteration count."""

    intercept: float
    number_weights: list[float]
    level_weights: LevelTable
    train_rows: int
    iterations: int


def solve(design: Design, penalty: float = 0.0) -> Solution:
    """Minimise the squared errors plus `penalty` times the squared weights, with numeric features standardised."""
    stacked_factors = np.vstack(
        [design.within_cells, design.triangle(design.cell_means)]
    )
    with np.errstate(over="ignore"):
        norms = np.linalg.norm(stacked_factors, axis=0)
    if not np.isfinite(norms).all():
        raise DataError("The training rows hold numbers too large to be squared.")

    # Iterate in an orthonormal basis so that tiny differences between columns are as accurate as the columns themselves.
    safe_norms = np.where(norms > 0, norms, 1)
    _, singular_values, basis = np.linalg.svd(
        np.vstack(
            [
                stacked_factors / safe_norms,
                np.finfo(float).eps * np.eye(len(safe_norms)),
            ]
        ),
        False,
    )
    from_basis = singular_values[:, None] * basis * safe_norms
    basis_columns = design.centred(
        design.mixed(
            design.cell_means, (basis / safe_norms / singular_values[:, None]).T
        )
    )
    indicator_weights, residuals, iterations = _explain_by_levels(
        design, basis_columns, len(singular_values), penalty
    )

    # Both matrices hold the standardised numeric features, then the label. A constant gets scale 0 and hence weight 0.
    scales = np.append((norms > 0)[:-1] * math.sqrt(design.rows) / safe_norms[:-1], 1)
    error_matrix = (
        np.vstack([design.within_cells, design.triangle(residuals) @ from_basis])
        * scales
    )
    penalty_matrix = np.vstack(
        [
            design.triangle(indicator_weights) @ from_basis * scales,
            np.eye(len(scales))[:-1],
        ]
    )
    objective = np.vstack(
        [error_matrix, math.sqrt(penalty) * penalty_matrix]
    ) / math.sqrt(design.rows)
    numeric_weights = scales[:-1] * _solve_with_tie_break(objective, penalty_matrix)

    residual_coefficients = np.append(-numeric_weights, 1)
    level_weights, mean_level_effect = design.level_weights(
        design.mixed(indicator_weights, (from_basis @ residual_coefficients)[:, None])
    )
    intercept = float(design.means @ residual_coefficients - mean_level_effect)
    return Solution(
        intercept, numeric_weights.tolist(), level_weights, design.rows, iterations
    )


def _solve_with_tie_break(objective: np.ndarray, tie_break: np.ndarray) -> np.ndarray:
    """Regress the last column of `objective` on the others, breaking ties by the same regression on `tie_break`."""
    u, singular_values, vt = np.linalg.svd(objective[:, :-1], full_matrices=False)
    is_nonzero = singular_values > _ZERO_STD_THRESHOLD
    solution = (objective[:, -1] @ u[:, is_nonzero] / singular_values[is_nonzero]) @ vt[
        is_nonzero
    ]
    null_space = vt[~is_nonzero].T
    return (
        solution
        + null_space
        @ np.linalg.lstsq(
            tie_break[:, :-1] @ null_space,
            tie_break @ np.append(-solution, 1),
            rcond=None,
        )[0]
    )


def _explain_by_levels(design: Design, residual, width: int, penalty: float) -> tuple:
    """Regress each column on the indicators alone, and return the weights, residuals and iteration count.

    Uses conjugate gradients. Starting from zero keeps the iterates in the span of the data, so they converge to the
    minimum-norm weights. A column stops updating once its gradient or step falls to the level of rounding error.
    """
    gradient = direction = design.to_levels(residual)
    weights = design.mixed(gradient, np.zeros((width, width)))
    grad_sq_norm = design.squares(gradient)
    threshold = _TOLERANCE**2 * design.largest_level_square
    is_active = np.ones(width, bool)
    for iteration in range(1, 20 * design.level_count + 100):
        is_active &= grad_sq_norm > threshold
        if not is_active.any():
            return weights, residual, iteration
        cell_direction = design.centred(design.to_cells(direction))
        cell_sq_norm, gradient_after_step = design.sweep(residual, cell_direction)
        curvature = cell_sq_norm + (penalty and penalty * design.squares(direction))
        step = np.divide(grad_sq_norm, curvature, out=np.zeros(width), where=is_active)
        weights = design.plus(weights, step, direction)
        residual = design.centred(design.plus(residual, -step, cell_direction))
        gradient = design.plus(
            gradient_after_step(step, residual), np.full(width, -penalty), weights
        )
        prev_grad_sq_norm = grad_sq_norm
        grad_sq_norm = design.squares(gradient)
        is_active &= step * prev_grad_sq_norm > _TOLERANCE**2
        direction = design.plus(
            gradient,
            np.divide(
                grad_sq_norm, prev_grad_sq_norm, out=np.zeros(width), where=is_active
            ),
            direction,
        )
    raise DataError("The least-squares fit did not converge.")
