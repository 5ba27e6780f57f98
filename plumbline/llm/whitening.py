"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    size,
    when,
)

from plumbline.errors import ArtifactError, DataError, SettingsError
from plumbline.functions.names import column as column_named
from plumbline.llm.eigen_refinement import compute_refined_eigenpairs
from plumbline.llm.frames import packed, unpack_row
from plumbline.sources import files


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: row count, mean, unit eigenvectors (columns of `components`) and their variances."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int | None = None
    ) -> Whitening:
        """Fit at most `components` principal components on all valid vectors in an array `column`, including duplicates.

        A vector is invalid if it is null or empty, contains a null, NaN or infinity, or does not have the most common
        length (ties go to the greater length). Zero-variance directions cannot be scaled and are dropped, so an input
        with fewer than two distinct valid vectors has no components. Repeated eigenvalues get an arbitrary orthonormal
        basis of their eigenspace. The largest-magnitude entry of each component is positive.
        """
        if components is not None and components < 1:
            raise SettingsError("components must be positive.")
        count, mean, covariance = compute_moments(df, column)
        if not count:
            return cls(0, mean, covariance, np.zeros(0), 0.0)
        eigenvalues, eigenvectors, _ = compute_refined_eigenpairs(covariance)
        selected = np.flatnonzero(
            eigenvalues
            > 16 * len(eigenvalues) * np.finfo(np.float64).eps * eigenvalues[0]
        )[:components]
        signs = np.sign(
            eigenvectors[
                np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
            ]
        )
        return cls(
            count,
            mean,
            (eigenvectors * signs)[:, selected],
            eigenvalues[selected],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add `whitened`, with one entry per component, or null for invalid vectors. Keeps all rows; needs no shuffle."""
        dim, n_components = self.components.shape
        transform_bc = df.sparkSession.sparkContext.broadcast(
            (self.mean, self.components / np.sqrt(self.variances))
        )

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            (mean, projection), is_invalid = transform_bc.value, vectors.is_null()
            whitened = (_matrix(vectors.drop_null(), dim) - mean) @ projection
            end_offsets = n_components * np.cumsum(
                ~is_invalid.to_numpy(zero_copy_only=False)
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32),
                whitened.ravel(),
                mask=is_invalid,
            )

        vector = _to_double_array(column)
        whitened = project.asNondeterministic()(
            when(is_finite_vector(vector) & (size(vector) == dim), vector)
        )
        return unpack_row(packed(df, whitened=whitened), {"whitened": col("whitened")})

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        covariance = compute_moments(
            self.apply(df.select(column_named(column)), column), "whitened"
        )[2]
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the transform to a new path as full-precision JSON."""
        if files.exists(spark, path):
            raise ArtifactError(f"{path} exists already.")
        files.write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a transform written by `save`."""
        record = files.read_json(spark, path, "whitening")
        mean = np.array(record["mean"])
        variances = np.array(record["variances"])
        components = np.reshape(record["components"], (len(mean), len(variances)))
        return cls(
            record["rows"], mean, components, variances, record["total_variance"]
        )


def is_finite_vector(vector: Column) -> Column:
    """Check that a double array is non-empty and all finite. A null element makes the NaN check null, so it fails too."""
    has_no_nan = ~array_contains(vector, np.nan)
    return coalesce(
        has_no_nan & (array_min(vector) > -np.inf) & (array_max(vector) < np.inf),
        lit(False),
    )


def compute_moments(df: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the valid vectors.

    Vectors are centred before they are multiplied, so a large common offset causes no loss of precision.
    """
    finite_df = df.select(_to_double_array(column).alias("vector")).filter(
        is_finite_vector(col("vector"))
    )
    dim_counts_df = finite_df.groupBy(size("vector").alias("width")).agg(
        F.count("*").alias("count"), F.min("vector")
    )
    most_common = dim_counts_df.orderBy(desc("count"), desc("width")).first()
    if most_common is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    dim, count, reference = most_common
    valid_df = finite_df.filter(size("vector") == dim)
    upper_mask = np.triu(np.ones((dim, dim), bool))
    # Shift by one of the input vectors so that the mean of a constant dimension is exact.
    mean = (
        reference
        + _sum_over_blocks(valid_df, dim, lambda block: (block - reference).sum(axis=0))
        / count
    )

    def compute_cross_products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred)[upper_mask]

    covariance = np.zeros((dim, dim))
    covariance[upper_mask] = covariance.T[upper_mask] = (
        _sum_over_blocks(valid_df, dim, compute_cross_products) / count
    )
    if not np.isfinite(covariance).all():
        raise DataError("The vectors hold numbers too large to be squared.")
    return count, mean, covariance


def _sum_over_blocks(
    vectors_df: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of vectors, first within each partition and then element-wise across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(
            sum((block_fn(_matrix(batch["vector"], dim)) for batch in batches), 0.0)
        )
        yield pa.record_batch([np.arange(len(total)), total], ["entry", "total"])

    totals_df = (
        vectors_df.mapInArrow(sum_partition, "entry long, total double")
        .groupBy("entry")
        .sum("total")
    )
    return totals_df.toArrow().sort_by("entry")[1].to_numpy()


def _to_double_array(column: str) -> Column:
    return column_named(column).cast("array<double>")


def _matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)
