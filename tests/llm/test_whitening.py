import math

import numpy as np
import pytest

from plumbline.llm.eigen_refinement import compute_refined_eigenpairs
from plumbline.llm.queries import whitened_embeddings
from plumbline.llm.whitening import Whitening
from plumbline.runtime import create_small_dataframe
from tests.llm.corpora import assert_columns_preserved, add_conflicting_columns
from tests.support import collect_dicts, collect_by_key, read_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 2.0, 3.0],
    [math.nan, 0.0, 0.0, 0.0],
    [0.0, 0.0, -math.inf, 0.0],
]
SPECTRA = {
    "apart": np.arange(1.0, 41),
    "clusters": np.concatenate(
        [1 + 1e-9 * np.arange(10), 2 + 1e-12 * np.arange(5), 3 + 1e-5 * np.arange(9)]
    ),
    "equal": np.repeat([0.0, 1.0, 7.0], 8),
    "graded": np.logspace(0, -14, 30),
    "beyond float32": np.array([1e200, 2e200, 2.0000001e200]),
    "wide": np.linspace(1, 2, 400) ** 8,
    "one": np.array([5.0]),
}


def embeddings(spark, vectors):
    return create_small_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_refines_single_precision_eigenvectors_to_double_precision(spectrum):
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors, errors = compute_refined_eigenpairs(
        (matrix + matrix.T) / 2
    )
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() < 1e-13 * eigenvalues[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * eigenvalues[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert len(errors) <= 5 and (errors[0] > 1e-9 or len(eigenvalues) == 1)


def test_whitening_matches_numpy_with_large_offset_and_invalid_rows(spark, tmp_path):
    rng = np.random.default_rng(2)
    valid_vectors = 1e9 + rng.standard_normal((90, 4)) @ rng.standard_normal((4, 4))
    valid_vectors[:30] = valid_vectors[0]
    df = add_conflicting_columns(
        embeddings(spark, [*valid_vectors.tolist(), *INVALID_VECTORS])
    )
    Whitening.fit(df, components=3).save(spark, str(tmp_path / "whitening"))
    whitening = Whitening.load(spark, str(tmp_path / "whitening"))
    assert_columns_preserved(whitening.apply(df))
    actual = [
        row["whitened"]
        for _, row in sorted(collect_by_key(whitening.apply(df), "vec_id").items())
    ]
    assert actual[90:] == [None] * len(INVALID_VECTORS)

    left_vectors, singular_values, _ = np.linalg.svd(
        (valid_vectors - 1e9) - (valid_vectors - 1e9).mean(axis=0), full_matrices=False
    )
    expected = (
        math.sqrt(90) * left_vectors[:, :3] * np.sign(left_vectors[0, :3] * actual[0])
    )
    assert np.array(actual[:90]) == pytest.approx(expected, abs=1e-6)
    assert whitening.explained == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum(), rel=1e-10
    )
    assert (
        whitening.identity_error(df)
        < 1e-11
        < whitening.identity_error(df.filter("vec_id > 20"))
    )


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        (INVALID_VECTORS[:2], 0),
        ([[0.1, 0.3]] * 7, 0),
        ([[step, 2 * step, 0.5] for step in (0.0, 1.0, 5.0)], 1),
    ],
    ids=["no rows", "no sound rows", "equal rows", "on a line"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_dicts(whitened_embeddings(spark, str(tmp_path)))
    assert len(actual) == components * len(vectors)
    assert all(
        row["explained"] == pytest.approx(1) and row["identity_error"] < 1e-9
        for row in actual
    )


def test_whitening_query_matches_numpy_and_exact_integer_arithmetic(
    spark, small_tables
):
    input_rows = sorted(
        read_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(quantized.T, bias=True))
    )
    expected = (
        (quantized - quantized.mean(axis=0))
        @ eigenvectors[:, :32]
        / np.sqrt(eigenvalues[:32])
    )

    table = (
        whitened_embeddings(spark, small_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(len(input_rows), 32)
        for name in table.column_names
    }
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-8
    )
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(actual["explained"] / (eigenvalues[:32] / eigenvalues.sum()) - 1).max()
        < 1e-12
    )
    assert (actual["n"] == len(input_rows)).all() and actual[
        "identity_error"
    ].max() < 1e-12
