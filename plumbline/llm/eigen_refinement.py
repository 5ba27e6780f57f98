"""Symmetric eigendecomposition in single precision, refined to double precision (Ogita and Aishima, 2018-19)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plumbline.errors import DataError

# Eigenvalues are clustered unless their gap is this many times the current error, since each step divides by the gap.
_SEPARATION_FACTOR = 100
_MAX_ITERATIONS = 20


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, and the relative error initially and after each step."""

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]


def compute_refined_eigenpairs(matrix: np.ndarray) -> Eigenpairs:
    """Solve in float32, then refine iteratively with matrix products until only float64 rounding error remains.

    Convergence is roughly quadratic. A refinement step only orthonormalizes the eigenvectors within a cluster and
    cannot separate them, so each cluster is then solved as a small eigenproblem of its own.
    """
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    matrix, identity = matrix / scale, np.eye(len(matrix))
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    errors = []
    for _ in range(_MAX_ITERATIONS):
        residual = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        # Symmetrize: asymmetric rounding error would be divided by the eigenvalue gaps and break orthogonality.
        projected = (projected + projected.T) / 2
        values = np.diag(projected) / (1 - np.diag(residual))
        errors.append(
            float(
                np.linalg.norm(projected - np.diag(values)) + np.linalg.norm(residual)
            )
        )
        order = np.argsort(-values, kind="stable")
        if errors[-1] <= 8 * len(matrix) * np.finfo(np.float64).eps:
            return Eigenpairs(scale * values[order], vectors[:, order], errors)

        clusters = np.split(
            order,
            np.flatnonzero(
                -np.diff(values[order]) > 2 * _SEPARATION_FACTOR * errors[-1]
            )
            + 1,
        )
        is_separated = np.ones(matrix.shape, bool)
        for members in clusters:
            is_separated[np.ix_(members, members)] = False
        correction = np.divide(
            projected + values * residual,
            values - values[:, None],
            out=residual / 2,
            where=is_separated,
        )
        vectors = vectors + vectors @ correction
        for members in (cluster for cluster in clusters if len(cluster) > 1):
            vectors[:, members] = _solve_cluster_subspace(
                matrix, vectors[:, members], values[members].mean()
            )
    raise DataError("The eigenvectors did not converge.")


def _solve_cluster_subspace(
    matrix: np.ndarray, basis: np.ndarray, shift: float
) -> np.ndarray:
    """Rotate a cluster's `basis` into eigenvectors. Subtracting `shift` widens the relative eigenvalue gaps."""
    return basis @ np.linalg.eigh(basis.T @ (matrix @ basis - shift * basis))[1]
