import random
import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from plumbline.functions import products
from plumbline.housing import ATTRIBUTE_COLUMNS, FEATURES
from plumbline.models import designs, least_squares
from plumbline.models.model import fit_model, select_training_rows
from plumbline.queries import streams, training
from plumbline.runtime import run_in_parallel
from plumbline.settings import LINEAR, RIDGE, Features, ModelSettings
from tests import brute_force
from tests.brute_force import (
    DenseLinearModel,
    HighPrecisionLinearModel,
    filter_complete_rows,
    is_finite,
)
from tests.odd_data import make_home, write_tables
from tests.support import (
    collect_dicts,
    collect_by_key,
    only,
    read_rows,
    same_value,
    collect_sorted_tuples,
)


def fitted(spark, rows: list[dict], features: Features = FEATURES, name: str = LINEAR):
    settings = ModelSettings(name)
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)
    return fit_model(
        select_training_rows(df, features, settings).usable(), features, settings
    )


def assert_same_fit(model, expected: DenseLinearModel) -> None:
    weights = dict(zip(expected.names, expected.weights))
    assert model.regressor.coefficients(model.features) == pytest.approx(
        weights, rel=1e-6, abs=1e-4
    )
    assert model.regressor.intercept == pytest.approx(expected.intercept, rel=1e-6)


def test_default_model_finds_minimum_norm_solution(spark, tables):
    train_rows = filter_complete_rows(read_rows(tables, "sold_homes"))
    expected = DenseLinearModel(train_rows)
    actual = collect_by_key(training.train_linear_model(spark, tables), "feature")
    assert sorted(actual, key=lambda name: actual[name]["feature_index"]) == sorted(
        expected.names
    )
    coefficients = [actual[name]["coefficient"] for name in expected.names]
    assert coefficients == pytest.approx(expected.weights, rel=1e-7, abs=1e-6)
    for row in actual.values():
        summary = (row["intercept"], row["train_row_count"], row["train_rmse"])
        assert summary == pytest.approx(
            (expected.intercept, len(train_rows), expected.measure(train_rows)["rmse"])
        )


@pytest.mark.parametrize("count", [2, 6])
def test_fits_with_fewer_rows_than_features(spark, count):
    rng = random.Random(count)
    rows = [make_home(rng, view=0.1, state="QV") for _ in range(count)]
    model = fitted(spark, rows)
    assert_same_fit(model, DenseLinearModel(rows))
    assert [
        model.regressor.coefficients(FEATURES)[name]
        for name in ("view", "waterfront", "state=QV")
    ] == [0, 0, 0]


def test_large_feature_offset_preserves_precision(spark):
    rows = [{"x": 1e12 + i, "y": 3.0 * i + i % 2} for i in range(500)]
    features = Features("y", ("x",))
    assert_same_fit(fitted(spark, rows, features), DenseLinearModel(rows, features))


def add_placeholder_row(rows: list[dict], value: float) -> list[dict]:
    """Return the rows plus a synthetic row with every attribute set to a feed's placeholder value."""
    return [
        *rows,
        filter_complete_rows(rows)[0]
        | dict.fromkeys(ATTRIBUTE_COLUMNS, value)
        | {"home_id": -1},
    ]


def test_distributed_fit_matches_reference_when_too_large_to_collect(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(designs, "FETCHED_ROWS", 1)
    rng = random.Random(5)
    features = replace(FEATURES, numeric=("sqft_living", "sqft_above", "sqft_basement"))
    rows = [
        row for row in (make_home(rng) for _ in range(300)) if row["city"][0] in "ABF"
    ]
    rows_with_outlier = add_placeholder_row(rows, 999_999_999)
    independent_features = replace(features, numeric=("sqft_lot", "view", "floors"))
    cases = [
        (rows, features, LINEAR),
        (rows, features, RIDGE),
        (rows_with_outlier, independent_features, LINEAR),
    ]
    models = run_in_parallel(spark, [partial(fitted, spark, *args) for args in cases])
    for model, (case_rows, case_features, name) in zip(models, cases):
        assert model.regressor.iterations > 1
        assert_same_fit(
            model,
            HighPrecisionLinearModel(
                case_rows, case_features, alpha=float(name == RIDGE), fill=name == RIDGE
            ),
        )


@pytest.mark.parametrize("categorical", [("city", "state"), ()])
def test_distributed_solver_runs_at_most_two_jobs_per_iteration(
    spark, monkeypatch, categorical
):
    monkeypatch.setattr(designs, "FETCHED_ROWS", 1)
    rng = random.Random(6)
    features = replace(FEATURES, categorical=categorical)
    sc = spark.sparkContext
    rows = [make_home(rng) for _ in range(300)]
    original_solver = least_squares._explain_by_levels

    def solve_in_job_group(*args):
        sc.setJobGroup(f"iterating on {categorical}", "")
        result = original_solver(*args)
        sc.setJobGroup("", "")
        return result

    monkeypatch.setattr(least_squares, "_explain_by_levels", solve_in_job_group)
    model = fitted(spark, rows, features)
    job_ids = sc.statusTracker().getJobIdsForGroup(f"iterating on {categorical}")
    assert 0 < len(job_ids) <= 2 * model.regressor.iterations
    assert_same_fit(model, DenseLinearModel(rows, features))


@pytest.mark.parametrize("placeholder", [99_999_999.0, 999_999_999.0])
def test_fits_are_numerically_stable_with_extreme_outlier(
    spark, small_tables, tmp_path, monkeypatch, placeholder
):
    monkeypatch.setattr(products, "CHUNK_ROWS", 1)
    homes = add_placeholder_row(read_rows(small_tables, "sold_homes"), placeholder)
    holdout_rows = read_rows(small_tables, "holdout_homes")
    write_tables(tmp_path, {"sold_homes": homes, "holdout_homes": holdout_rows})
    jobs = [
        training.train_linear_model,
        training.wide_linear_fit,
        training.cross_validate_linear_models,
        streams.stream_linear_refit,
    ]
    linear_df, wide_df, cv_df, refit_df = run_in_parallel(
        spark, [partial(job, spark, str(tmp_path)) for job in jobs]
    )

    train_rows = filter_complete_rows(homes)
    actual = collect_by_key(linear_df, "feature")
    expected = HighPrecisionLinearModel(train_rows)
    assert expected.measure(train_rows) == pytest.approx(
        DenseLinearModel(train_rows).measure(train_rows)
    )
    assert actual["waterfront"]["train_rmse"] == pytest.approx(
        expected.measure(train_rows)["rmse"]
    )
    # The outlier makes the three collinear area coefficients sensitive to float64 rounding, so use a wider tolerance.
    for name, weight in zip(expected.names, expected.weights):
        assert actual[name]["coefficient"] == pytest.approx(
            weight, rel=1e-4, abs=2 if "sqft" in name else 0.1
        )
    expected_wide = DenseLinearModel(
        train_rows, replace(FEATURES, categorical=("city", "state", "zipcode"))
    )
    assert only(wide_df)["train_rmse"] == pytest.approx(
        expected_wide.measure(train_rows)["rmse"]
    )
    fold_maes = [
        row["mae"]
        for row in collect_dicts(
            cv_df.filter(f"model_name = '{LINEAR}'").orderBy("fold")
        )
    ]
    assert fold_maes == pytest.approx(
        [
            fold["mae"]
            for fold in brute_force.compute_fold_scores(
                homes, 0.0, HighPrecisionLinearModel
            )
        ],
        rel=1e-5,
    )
    assert only(refit_df)["mae"] == pytest.approx(
        expected.measure(filter_complete_rows(holdout_rows))["mae"], rel=1e-5
    )


def test_numeric_feature_collinear_with_category_shares_weight_with_levels(spark):
    rng = random.Random(3)
    rows = [
        row | {"view": float(len(row["city"]))}
        for row in (make_home(rng) for _ in range(200))
    ]
    assert_same_fit(fitted(spark, rows), DenseLinearModel(rows))


def test_wide_fit_with_zipcodes_reaches_optimal_rmse(spark, tables):
    train_rows = filter_complete_rows(read_rows(tables, "sold_homes"))
    expected = DenseLinearModel(
        train_rows, replace(FEATURES, categorical=("city", "state", "zipcode"))
    )
    actual = only(training.wide_linear_fit(spark, tables))
    assert (actual["train_row_count"], actual["encoded_feature_count"]) == (
        len(train_rows),
        len(expected.names),
    )
    assert actual["train_rmse"] == pytest.approx(
        expected.measure(train_rows)["rmse"], rel=1e-6
    )


def test_holdout_metrics_and_samples(spark, tables):
    expected = DenseLinearModel(filter_complete_rows(read_rows(tables, "sold_homes")))
    holdout_rows = read_rows(tables, "holdout_homes")
    evaluated_rows = sorted(
        filter_complete_rows(holdout_rows), key=lambda row: row["home_id"]
    )
    metrics = {
        "model_name": LINEAR,
        "evaluated_row_count": len(evaluated_rows),
        **expected.measure(evaluated_rows),
    }
    assert only(training.evaluate_holdout(spark, tables)) == pytest.approx(metrics)
    sample = training.sample_predictions(spark, tables).toArrow()
    assert sample.column_names == ["actual_price", "predicted_price", *FEATURES.columns]
    assert sample["predicted_price"].to_pylist() == pytest.approx(
        expected.predict(evaluated_rows[:10])
    )


def test_scoring_labelled_rows_preserves_input_values(spark, tables):
    expected = DenseLinearModel(filter_complete_rows(read_rows(tables, "sold_homes")))
    valid_rows = [
        row
        for row in read_rows(tables, "holdout_homes")
        if filter_complete_rows([row | {"price": 0}])
    ]
    scored = collect_by_key(training.score_labelled_batch(spark, tables), "home_id")
    assert len(scored) == len(valid_rows)
    for row, expected_prediction in zip(valid_rows, expected.predict(valid_rows)):
        *input_values, prediction = scored[row["home_id"]].values()
        assert all(
            map(same_value, input_values, row.values())
        ) and prediction == pytest.approx(expected_prediction)
        assert list(scored[row["home_id"]])[-2:] == ["actual_price", "predicted_price"]


def test_scoring_string_columns_preserves_input_values(spark, tables):
    model = DenseLinearModel(filter_complete_rows(read_rows(tables, "sold_homes")))
    expected = []
    for row in sorted(
        read_rows(tables, "score_requests"), key=lambda row: row["request_id"]
    ):
        parsed_row = row | {
            name: brute_force.number(row[name]) for name in FEATURES.numeric
        }
        if filter_complete_rows([parsed_row | {"price": 0}]):
            expected.append(
                (*row.values(), pytest.approx(model.predict([parsed_row])[0]))
            )
    assert collect_sorted_tuples(training.score_batch(spark, tables)) == expected


def test_ridge_scores_every_holdout_row(spark, tables):
    labelled_rows = [
        row for row in read_rows(tables, "sold_homes") if is_finite(row["price"])
    ]
    holdout_rows = read_rows(tables, "holdout_homes")
    expected = zip(
        (row["home_id"] for row in holdout_rows),
        DenseLinearModel(labelled_rows, alpha=1.0, fill=True).predict(holdout_rows),
    )
    assert dict(
        collect_sorted_tuples(training.ridge_predictions(spark, tables))
    ) == pytest.approx(dict(expected))


def test_cross_validation_excludes_validation_fold_from_training(spark, tables):
    homes = read_rows(tables, "sold_homes")
    expected = [
        pytest.approx({"model_name": name, "fold": fold, **scores})
        for name, alpha in ((LINEAR, 0.0), (RIDGE, 1.0))
        for fold, scores in enumerate(brute_force.compute_fold_scores(homes, alpha))
    ]
    actual = collect_dicts(training.cross_validate_linear_models(spark, tables))
    assert sorted(actual, key=lambda row: (row["model_name"], row["fold"])) == expected


def test_ridge_search_selects_alpha_with_lowest_cv_rmse(spark, odd_tables):
    homes = read_rows(odd_tables, "sold_homes")
    actual = collect_by_key(training.ridge_alpha_search(spark, odd_tables), "alpha")
    assert sorted(actual) == [0.1, 1, 10, 100, 1000]
    for alpha, row in actual.items():
        scores = brute_force.compute_fold_scores(homes, alpha)
        for metric in ("mae", "rmse"):
            assert row[f"cv_{metric}_mean"] == pytest.approx(
                np.mean([fold[metric] for fold in scores])
            )
        assert row["is_best"] == (
            alpha
            == min(actual, key=lambda candidate: actual[candidate]["cv_rmse_mean"])
        )


def test_partition_reduction_has_bounded_memory_and_output_size():
    names = [f"x{i}" for i in range(16)]
    numeric_columns = dict(zip(names, np.random.default_rng(0).random((16, 10_000))))
    group_columns = {
        "model_no": np.zeros(10_000, int),
        "city": (np.arange(10_000) % 500).astype(str),
        "rows": np.ones(10_000),
    }
    batch = pa.record_batch(group_columns | numeric_columns)
    tracemalloc.start()
    try:
        reduced = pa.Table.from_batches(
            products.cell_means_and_factor(iter([batch] * 60), names, ["city"])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    assert reduced["rows"].to_numpy().sum() == 600_000 and len(reduced) <= 3 * (
        500 + 16
    )
