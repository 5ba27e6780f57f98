"""Brute-force, in-memory reference implementations of the numerical jobs."""

import hashlib
import math
import statistics
from collections import Counter
from decimal import Decimal, localcontext

import numpy as np

from plumbline.housing import FEATURES
from plumbline.settings import Features


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def number(text: str | None) -> float | None:
    try:
        return float(text.strip()) if text.strip().isascii() else None
    except (AttributeError, ValueError):
        return None


def filter_complete_rows(rows: list[dict], features: Features = FEATURES) -> list[dict]:
    return [
        row
        for row in rows
        if all(is_finite(row[name]) for name in (*features.numeric, features.target))
    ]


def level(row: dict, name: str) -> str:
    return (row[name] or "").strip()


def sort_by_hash(rows: list[dict], *key_columns: str, seed: int = 42) -> list[dict]:
    def hash_row(row: dict) -> bytes:
        return hashlib.sha256(
            ":".join(map(str, [seed, *(row[name] for name in key_columns)])).encode()
        ).digest()

    return sorted(rows, key=hash_row)


def metrics(actual, predicted) -> dict:
    errors = np.asarray(predicted) - actual
    mse = np.mean(errors**2)
    return {
        "mae": np.abs(errors).mean(),
        "rmse": math.sqrt(mse),
        "r2": 1 - mse / np.var(actual),
    }


class DenseLinearModel:
    """Least squares or ridge regression on a dense design matrix.

    With `fill`, missing values are imputed and one-hot columns are left unscaled.
    """

    def __init__(
        self,
        rows: list[dict],
        features: Features = FEATURES,
        alpha: float = 0.0,
        fill: bool = False,
    ):
        self.features, self.fills = features, {}
        if fill:
            for name in features.numeric:
                self.fills[name] = statistics.median(
                    row[name] for row in rows if is_finite(row[name])
                )
            for name in features.categorical:
                counts = Counter(filter(None, (level(row, name) for row in rows)))
                self.fills[name] = min(
                    counts, key=lambda value: (-counts[value], value)
                )
        self.levels = sorted(
            {
                (name, self._level(row, name))
                for row in rows
                for name in features.categorical
            }
        )
        self.names = [
            *features.numeric,
            *(f"{name}={value}" for name, value in self.levels),
        ]

        matrix = self._matrix(rows)
        labels = np.array([row[features.target] for row in rows])
        scale = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1.0)
        if fill:
            scale[len(features.numeric) :] = 1
        self.weights = self._solve(matrix, labels, scale, alpha)
        self.intercept = labels.mean() - matrix.mean(axis=0) @ self.weights

    def predict(self, rows: list[dict]) -> np.ndarray:
        return self._matrix(rows) @ self.weights + self.intercept

    def measure(self, rows: list[dict]) -> dict:
        return metrics([row[self.features.target] for row in rows], self.predict(rows))

    def _solve(
        self, matrix: np.ndarray, labels: np.ndarray, scale: np.ndarray, alpha: float
    ) -> np.ndarray:
        design = np.vstack(
            [
                (matrix - matrix.mean(axis=0)) / scale,
                math.sqrt(alpha) * np.eye(len(scale)),
            ]
        )
        targets = np.concatenate([labels - labels.mean(), np.zeros(len(scale))])
        return np.linalg.lstsq(design, targets, rcond=1e-10)[0] / scale

    def _level(self, row: dict, name: str) -> str:
        return level(row, name) or self.fills.get(name, "")

    def _matrix(self, rows: list[dict]) -> np.ndarray:
        def encode_row(row: dict) -> list[float]:
            row_levels = {
                (name, self._level(row, name)) for name in self.features.categorical
            }
            numeric_values = [
                row[name] if is_finite(row[name]) else self.fills[name]
                for name in self.features.numeric
            ]
            return numeric_values + [
                known_level in row_levels for known_level in self.levels
            ]

        return np.array([encode_row(row) for row in rows], dtype=float)


class HighPrecisionLinearModel(DenseLinearModel):
    """A `DenseLinearModel` solved with 150-digit precision, for data too ill-conditioned for double precision.

    When `alpha` is zero, a negligible ridge penalty selects the minimum-norm solution.
    """

    def _solve(
        self, matrix: np.ndarray, labels: np.ndarray, scale: np.ndarray, alpha: float
    ) -> np.ndarray:
        with localcontext(prec=150):
            num_params = len(scale) + 1
            gram = np.full((num_params + 1, num_params + 1), Decimal(0))
            for row in np.column_stack([np.ones(len(labels)), matrix, labels]):
                values = np.array([Decimal(value) for value in row[row != 0]])
                gram[np.ix_(row != 0, row != 0)] += np.outer(values, values)
            for i, feature_scale in enumerate(scale, 1):
                gram[i, i] += Decimal(alpha or 1e-60) * Decimal(feature_scale) ** 2
            for i in range(num_params):
                pivot_row = gram[i] / gram[i, i]
                gram -= np.outer(gram[:, i], pivot_row)
                gram[i] = pivot_row
        return gram[1:num_params, -1].astype(float)


def compute_fold_scores(
    rows: list[dict], alpha: float, model_cls: type[DenseLinearModel] = DenseLinearModel
) -> list[dict]:
    sorted_rows = sort_by_hash(
        [row for row in rows if is_finite(row["price"])], "home_id"
    )
    scores = []
    for fold in range(5):
        train_rows = [row for i, row in enumerate(sorted_rows) if i % 5 != fold]
        test_rows = sorted_rows[fold::5]
        fold_metrics = model_cls(train_rows, alpha=alpha, fill=True).measure(test_rows)
        scores.append(
            {"train_rows": len(train_rows), "test_rows": len(test_rows), **fold_metrics}
        )
    return scores


def neighbour_information(x, y, seed: int = 0) -> float:
    """Estimate mutual information with the first Kraskov (KSG) estimator, using k=3 and all pairwise distances."""
    if np.ptp(x) == 0:
        return 0.0
    rng = np.random.default_rng(seed)
    num_samples = len(x)
    x, y = (
        (values - np.mean(values)) / np.std(values)
        + 1e-10 * rng.standard_normal(num_samples)
        for values in (x, y)
    )
    return kraskov_estimate(x, y)


def kraskov_estimate(x, y) -> float:
    """Compute the KSG mutual information estimate for inputs that are already scaled and need no jitter."""
    num_samples = len(x)
    harmonic = np.concatenate([[0], np.cumsum(1 / np.arange(1, num_samples + 1))])
    total = 0.0
    for block in np.array_split(np.arange(num_samples), math.ceil(num_samples / 500)):
        x_distances, y_distances = np.abs(x[block, None] - x), np.abs(
            y[block, None] - y
        )
        radius = np.partition(np.maximum(x_distances, y_distances), 3, axis=1)[:, [3]]
        total += sum(
            harmonic[(distances < radius).sum(axis=1) - 1].sum()
            for distances in (x_distances, y_distances)
        )
    return max(0.0, harmonic[2] + harmonic[num_samples - 1] - total / num_samples)
