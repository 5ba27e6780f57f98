"""Test jobs on small synthetic datasets against hand-computed expected results."""

import json
import random
from datetime import datetime

import pytest

from plumbline.housing import FEATURES, RAW_COLUMNS
from plumbline.operators import quality
from plumbline.queries import features, files, listings, past_runs, prediction_errors
from tests.odd_data import to_csv_text, make_listing, make_source_file, write_tables
from tests.support import only, collect_sorted_tuples


@pytest.fixture
def on(spark, tmp_path):
    def run_job(job, **tables):
        write_tables(tmp_path, tables)
        return job(spark, str(tmp_path))

    return run_job


def records(*entries: tuple) -> list[dict]:
    """Build run records from (run_id, kind, model_name, body) tuples, timestamped on consecutive days."""
    return [
        {
            "record_id": i,
            "run_id": run_id,
            "record_kind": kind,
            "model_name": model_name,
            "written_at": datetime(2020, 1, i),
        }
        | {"body": body if isinstance(body, str) else json.dumps(body)}
        for i, (run_id, kind, model_name, body) in enumerate(entries, 1)
    ]


def raw_rows(*row_overrides: dict) -> list[dict]:
    return [
        {"row_id": row_id, **make_listing(random.Random(0), **overrides)}
        for row_id, overrides in enumerate(row_overrides, 1)
    ]


def make_homes(*entries: tuple) -> list[dict]:
    """Build home rows from (bedrooms, city) tuples, with a constant state and all other numeric features set to 0."""
    defaults = dict.fromkeys(FEATURES.numeric, 0.0) | {"state": "S", "price": 1.0}
    return [
        defaults | {"home_id": home_id, "bedrooms": bedrooms, "city": city}
        for home_id, (bedrooms, city) in enumerate(entries, 1)
    ]


def test_split_counts_are_reconciled(on):
    split_counts = {"train_row_count": 8, "test_row_count": 2}
    run_records = records(
        *((run_id, "split", None, split_counts) for run_id in (1, 2, 3)),
        (1, "training", "m", {"input_row_count": 7}),
        (1, "training", "m", {"input_row_count": 8}),
        (2, "training", "m", {"input_row_count": 9}),
        (4, "split", None, "{"),
    )
    log_keys = [(1, 1), (1, 2), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
    log_rows = [
        {"run_id": run_id, "prediction_id": prediction_id, "model_name": "m"}
        for run_id, prediction_id in log_keys
    ]
    assert collect_sorted_tuples(
        on(
            past_runs.reconcile_split_counts,
            run_records=run_records,
            prediction_log=log_rows,
        )
    ) == [
        (1, "m", 8, 8, 2, 2, "ok"),
        (2, "m", 9, 8, 1, 2, "train_mismatch"),
        (3, "m", None, 8, 1, 2, "test_mismatch"),
        (4, "m", None, None, 1, None, "invalid_split_record"),
        (5, "m", None, None, 1, None, "no_split_record"),
    ]


def test_selects_best_model_per_metric(on):
    run_records = records(
        (1, "metrics", "b", {"mae": 0.1, "rmse": 0.1, "r2": 1.0}),
        (1, "metrics", "b", {"mae": 2.0, "rmse": 3.0, "r2": 0.5}),
        (1, "metrics", "a", {"mae": 2.0, "rmse": 4.0}),
        (1, "metrics", "c", {"mae": 5.0, "rmse": "low", "r2": 0.7}),
        (1, "metrics", "d", "cut off"),
    )
    assert only(on(past_runs.choose_model_per_run, run_records=run_records)) == {
        **{"run_id": 1, "model_count": 3, "best_by_mae": "a", "best_mae": 2.0},
        **{"best_by_rmse": "b", "best_rmse": 3.0, "best_by_r2": "c", "best_r2": 0.7},
    }


def test_model_artifact_check_reports_each_failure_mode(on):
    valid_artifact = dict.fromkeys(["model_name", "model_path", "target_column"], "x")
    valid_artifact |= {
        "numeric_feature_columns": ["view"],
        "categorical_feature_columns": [],
    }
    run_records = records(
        (1, "artifact", "m", valid_artifact),
        (2, "metrics", "m", {}),
        (3, "artifact", "m", "[]"),
        (4, "artifact", "m", valid_artifact | {"target_column": 7, "model_path": None}),
        (
            5,
            "artifact",
            "m",
            valid_artifact | {"categorical_feature_columns": ["pool", "Garage"]},
        ),
    )
    assert collect_sorted_tuples(
        on(
            past_runs.check_model_artifacts,
            run_records=run_records,
            score_requests=[{"view": "1"}],
        )
    ) == [
        (1, "m", "ok", None),
        (2, "m", "not_found", None),
        (3, "m", "unreadable", None),
        (4, "m", "missing_keys", "model_path, target_column"),
        (5, "m", "missing_columns", "Garage, pool"),
    ]


@pytest.mark.parametrize("checks_per_scan", [1000, 2])
def test_validates_listings_against_rule_table(on, monkeypatch, checks_per_scan):
    monkeypatch.setattr(quality, "CHECKS_PER_SCAN", checks_per_scan)
    cases = [
        (("numeric", "view", None), ("failed", 2, 2)),
        (("positive", "floors", None), ("passed", 0, None)),
        (("warn_constant", "country", "USA"), ("warning", 1, 3)),
        (("required", "pool", None), ("missing_column", None, None)),
        (("rhymes", "city", None), ("unknown_rule", None, None)),
    ]
    rules = [
        {
            "rule_id": rule_id,
            "rule_set": "s",
            **dict(zip(["rule_kind", "column_name", "expected_value"], rule)),
        }
        for rule_id, (rule, _) in enumerate(cases)
    ]
    rows = raw_rows({}, {"view": "x"}, {"view": " ", "country": "CAN"})
    result_df = on(
        listings.validate_by_rule_table, listings_raw=rows, quality_rules=rules
    )
    outcomes_df = result_df.select("rule_id", "status", "violations", "first_row_id")
    assert collect_sorted_tuples(outcomes_df) == [
        (rule_id, *outcome) for rule_id, (_, outcome) in enumerate(cases)
    ]


def test_quality_summary_counts(on):
    rows = raw_rows(
        {"view": "3"},
        {"view": "3"},
        {"view": "3.0"},
        {"view": "x"},
        {"view": "nan"},
        {"price": "-1"},
    )
    assert collect_sorted_tuples(on(listings.quality_summary, listings_raw=rows)) == [
        (6, 1, 3, 1, 2)
    ]


def test_duplicate_check_uses_last_column_when_header_name_repeats(on):
    header, record = to_csv_text(raw_rows({})).splitlines()
    source_files = [
        make_source_file(name, f"{name},{header}\na,{record}\nb,{record}")
        for name in ("city", "note")
    ]
    result_df = on(files.validate_source_files, source_files=source_files)
    outcomes_df = result_df.select(
        "file_name", "failed_rule", "first_line", "column_count"
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("city", "duplicate", 3, None),
        ("note", None, None, len(RAW_COLUMNS) + 1),
    ]


def test_errors_by_price_band(on):
    # The quartiles of 10, 20, 30, 40 and 50 are 20, 30 and 40. They include the blank-city row, which is then dropped.
    sales = [
        ("A", 10.0, 13.0),
        (" A", 20.0, 19.0),
        ("", 30.0, 0.0),
        ("B", 40.0, 35.0),
        ("A", 50.0, 50.0),
    ]
    log_rows = [
        {
            "prediction_id": i,
            "model_name": "m",
            "city": city,
            "actual_price": actual,
            "predicted_price": predicted,
        }
        for i, (city, actual, predicted) in enumerate(sales)
    ]
    assert collect_sorted_tuples(
        on(
            prediction_errors.errors_by_price_band,
            prediction_log=[*log_rows, log_rows[0]],
        )
    ) == [
        ("m", "A", 1, 2, 1.0, 2.0),
        ("m", "A", 4, 1, 0.0, 0.0),
        ("m", "B", 3, 1, -5.0, 5.0),
    ]


def test_vectors_are_scaled_but_not_centred(on):
    # The standard deviation is 2 for bedrooms, 0.5 for each one-hot city column and 0 for the constant state.
    tables = {
        "sold_homes": make_homes((1.0, "a"), (5.0, "b")),
        "holdout_homes": make_homes((3.0, "b"), (0.0, "new")),
    }
    assert collect_sorted_tuples(on(features.vectorize_features, **tables)) == [
        (1, "bedrooms", 1, 3.0, 1.5),
        (1, "city=b", 3, 1.0, 2.0),
        (1, "state=S", 13, 1.0, 1.0),
        (2, "state=S", 13, 1.0, 1.0),
    ]


def test_preprocessing_imputes_before_standardising(on):
    # After imputing the median (2), bedrooms are 0, 2, 2, 2 and 4, with mean 2 and variance 1.6.
    train_rows = make_homes((0.0, "b"), (2.0, "b"), (2.0, "a"), (None, ""), (4.0, None))
    result_df = on(
        features.preprocess_features,
        sold_homes=train_rows,
        holdout_homes=make_homes((None, " "), (6.0, "new")),
    )
    assert collect_sorted_tuples(
        result_df.filter("feature = 'bedrooms' OR feature_value != 0")
    ) == [
        (1, "bedrooms", 0, 0.0),
        (1, "city_b", 16, 1.0),
        (1, "state_S", 17, 1.0),
        (2, "bedrooms", 0, pytest.approx(4 / 1.6**0.5)),
        (2, "state_S", 17, 1.0),
    ]


def test_history_keeps_superseded_metrics_and_health_uses_latest(on):
    run_records = records(
        (
            1,
            "metrics",
            "a",
            {"evaluated_row_count": 2, "mae": 9, "rmse": 9.5, "r2": 0.1},
        ),
        (1, "metrics", "a", {"evaluated_row_count": "2", "mae": 1.5}),
        (
            1,
            "training",
            "a",
            {"train_row_count": 8, "test_row_count": 2, "encoded_feature_count": 5},
        ),
        (2, "metrics", "b", '{"mae": 1'),
    )
    history_df = on(
        past_runs.metrics_history, run_records=[*run_records, run_records[0]]
    )
    assert collect_sorted_tuples(
        history_df.select(
            "record_id", "readable", "evaluated_row_count", "mae", "rmse", "r2"
        )
    ) == [
        (1, True, 2, 9.0, 9.5, 0.1),
        (2, True, None, 1.5, None, None),
        (4, False, None, None, None, None),
    ]
    health_df = on(past_runs.model_health, run_records=run_records)
    assert collect_sorted_tuples(health_df) == [
        (1, "a", 8, 2, 5, 1.5, None, None),
        (2, "b", *[None] * 6),
    ]


def test_feature_readiness_joins_models_to_transform_records_by_run(on):
    artifact = {
        "target_column": "price",
        "numeric_feature_columns": ["x", "y"],
        "categorical_feature_columns": [],
    }
    transform = {
        "output_row_count": 7,
        "derived_columns": ["state", "zipcode"],
        "drop_columns": [],
    }
    run_records = records(
        (1, "artifact", "a", artifact),
        (1, "transform", None, transform),
        (2, "artifact", "a", artifact),
    )
    assert collect_sorted_tuples(
        on(past_runs.feature_readiness, run_records=run_records)
    ) == [
        (1, "a", 7, "price", 2, 0, "state, zipcode", ""),
        (2, "a", None, "price", 2, 0, None, None),
    ]


def test_largest_prediction_errors_and_price_range(on):
    # The errors are 0, -1, 2, ..., -11, followed by 11. The last price has no prediction but is included in the range.
    prices = [
        *((100.0, 100.0 + i * (-1) ** i) for i in range(12)),
        (50.0, 61.0),
        (900.0, None),
    ]
    defaults = {
        "run_id": 1,
        "model_name": "m",
        "city": "A",
        "bedrooms": 1.0,
        "bathrooms": 1.0,
        "sqft_living": 1.0,
    }
    log_rows = [
        defaults
        | {"prediction_id": i, "actual_price": actual, "predicted_price": predicted}
        for i, (actual, predicted) in enumerate(prices)
    ]
    top_errors_df = on(
        prediction_errors.largest_misses, prediction_log=[*log_rows, log_rows[11]]
    )
    top_errors = collect_sorted_tuples(
        top_errors_df.select("place", "prediction_id", "absolute_error", "ape_percent")
    )
    assert top_errors == [
        (1, 11, 11, 11),
        (2, 12, 11, 22),
        *((13 - i, i, i, i) for i in range(10, 2, -1)),
    ]
    assert collect_sorted_tuples(
        on(prediction_errors.prediction_range, prediction_log=log_rows)
    ) == [(1, "m", 50.0, 900.0)]
