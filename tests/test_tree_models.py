"""Tree models have no exact expected outputs, so these tests check invariants and holdout accuracy.

Most tests use small ensembles, configured through the user-facing settings.
"""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from plumbline.errors import TooFewRowsError
from plumbline.housing import FEATURES, RUN_SETTINGS
from plumbline.models import boosting_curve, trees
from plumbline.models.boosting_curve import fit_with_early_stopping, has_stalled
from plumbline.models.model import Model, fit_model
from plumbline.operators.inputs import complete_inputs
from plumbline.plans import model_stages
from plumbline.plans.run import Run
from plumbline.queries import features, training
from plumbline.runtime import run_in_parallel
from plumbline.settings import (
    BOOSTING,
    FOREST,
    BoostingSettings,
    Features,
    ForestSettings,
    with_overrides,
)
from plumbline.sources.tables import open_table, read_table
from tests import brute_force
from tests.support import (
    collect_dicts,
    collect_by_key,
    physical_plan,
    read_rows,
    collect_sorted_tuples,
)

SMALL_MODEL_SETTINGS = with_overrides(
    RUN_SETTINGS,
    {
        "model": {
            "forest": {"trees": 30, "depth": 5},
            "boosting": {"rounds": 4, "depth": 3},
        },
        "review": {
            "candidate_forest": {"trees": 8, "depth": 4},
            "importance_forest": {"trees": 30},
        },
    },
)


@pytest.fixture(scope="module")
def sold(spark, odd_tables):
    return complete_inputs(
        read_table(spark, odd_tables, "sold_homes").filter("price < 1e7"), FEATURES
    )


@pytest.mark.parametrize("name", [FOREST, BOOSTING])
def test_tree_model_beats_mean_baseline_and_predicts_identically_after_reload(
    spark, sold, odd_tables, tmp_path, name
):
    model = fit_model(
        sold, FEATURES, with_overrides(SMALL_MODEL_SETTINGS.model, {"name": name})
    )
    holdout_df = read_table(spark, odd_tables, "holdout_homes").filter(
        "abs(price) < 1e7"
    )
    scored_df = model.score(holdout_df).select(
        "home_id", "city", "actual_price", "predicted_price"
    )
    _, cities, actual, predicted = map(np.array, zip(*collect_sorted_tuples(scored_df)))
    assert "New" in cities
    min_price, mean_price, max_price = sold.agg(
        F.min("price"), avg("price"), F.max("price")
    ).first()
    assert np.abs(predicted - actual).mean() < 0.6 * np.abs(mean_price - actual).mean()
    if name == FOREST:
        assert model.regressor.ensemble.getNumTrees == 30
        assert min_price <= predicted.min() and predicted.max() <= max_price

    model.save(spark, str(tmp_path))
    assert collect_sorted_tuples(
        Model.load(spark, str(tmp_path)).score(holdout_df).select(scored_df.columns)
    ) == collect_sorted_tuples(scored_df)


def test_boosting_predicts_mean_below_min_leaf_size(sold):
    small_df = sold.orderBy("home_id").limit(6)
    settings = with_overrides(SMALL_MODEL_SETTINGS.model, {"name": BOOSTING})
    assert fit_model(small_df, FEATURES, settings).measure(small_df)[
        "r2"
    ] == pytest.approx(0, abs=1e-9)
    with pytest.raises(TooFewRowsError):
        fit_model(small_df.limit(1), FEATURES, settings)


def test_learning_curve_stops_when_validation_error_plateaus(spark, sold):
    settings = BoostingSettings(rounds=40, learning_rate=0.7, leaf_rows=2, patience=2)
    curve = collect_dicts(
        fit_with_early_stopping(sold, FEATURES, ["home_id"], settings, seed=42)
        .curve(spark)
        .orderBy("round_no")
    )
    rows = brute_force.sort_by_hash(collect_dicts(sold), "home_id")
    val_count = -(-len(rows) // 10)
    y_val, y_train = (
        np.array([row["price"] for row in subset])
        for subset in (rows[:val_count], rows[val_count:])
    )
    expected_baseline = (
        0,
        len(y_train),
        val_count,
        y_train.std(),
        np.sqrt(np.mean((y_val - y_train.mean()) ** 2)),
    )
    assert tuple(curve[0].values())[:5] == pytest.approx(expected_baseline)

    train_errors, val_errors = (
        [row[name] for row in curve] for name in ("train_rmse", "validation_rmse")
    )
    assert (
        train_errors == sorted(train_errors, reverse=True)
        and train_errors[1] > 0.3 * train_errors[0]
    )
    assert [has_stalled(val_errors[: end + 1], 2) for end in range(len(curve))] == [
        False
    ] * (len(curve) - 1) + [True]
    assert [row["round_no"] for row in curve if row["is_best"]] == [
        np.argmin(val_errors)
    ]


@pytest.mark.parametrize("key", [["home_id"], []])
def test_early_stopping_saves_trees_up_to_best_round(spark, run, odd_tables, key):
    boosting = {
        "early_stopping": True,
        "learning_rate": 0.7,
        "leaf_rows": 2,
        "patience": 2,
    }
    run = run.using(model={"name": BOOSTING, "boosting": boosting})
    table = open_table(spark, odd_tables, "sold_homes")
    record = model_stages.train(
        run, table._replace(rows=table.rows.filter("price < 1e7")), key=key
    )
    model = model_stages.load_model(run)
    assert (
        0
        < model.regressor.ensemble.getNumTrees
        == record["best_round"]
        == record["last_round"] - 2
    )
    row_counts = [
        record[f"{subset}_row_count"] for subset in ("train", "validation", "rejected")
    ]
    assert (
        sum(row_counts) == record["input_row_count"]
        and row_counts[2] == spark.read.parquet(record["rejected_path"]).count()
    )


def test_boosting_predicts_mean_when_no_round_improves(spark):
    columns = Features("y", ("x",))
    constant_target_df = complete_inputs(
        spark.range(50).selectExpr("id", "id AS x", "7 AS y"), columns
    )
    result = fit_with_early_stopping(
        constant_target_df, columns, ["id"], BoostingSettings(patience=1), seed=1
    )
    assert (
        result.best_round == 0
        and Model(BOOSTING, columns, result.regressor).measure(constant_target_df)[
            "mae"
        ]
        == 0
    )


@pytest.mark.parametrize("name", [FOREST, BOOSTING])
def test_multi_partition_training_is_independent_of_input_partitioning(
    sold, monkeypatch, name
):
    monkeypatch.setattr(trees, "SMALL_TASK_ROWS", 100)
    input_dfs = [sold.coalesce(1), sold.repartition(3)]
    settings = with_overrides(SMALL_MODEL_SETTINGS.model, {"name": name})
    models = (fit_model(df, FEATURES, settings) for df in input_dfs)
    first_df, second_df = (
        model.predict(sold).select("home_id", "_prediction") for model in models
    )
    assert dict(collect_sorted_tuples(first_df)) == pytest.approx(
        dict(collect_sorted_tuples(second_df)), rel=1e-12
    )


def test_feature_importances_support_high_cardinality_categorical(spark):
    columns = Features("y", ("x",), ("city",))
    homes_df = complete_inputs(
        spark.range(12_000).selectExpr("id AS x", "id AS y", "string(id) AS city"),
        columns,
    )
    rows_by_rank = collect_by_key(
        trees.forest_importances(
            homes_df, columns, ForestSettings(trees=1, depth=1), seed=1
        ),
        "place",
    )
    assert len(rows_by_rank) == 12_001 and (
        rows_by_rank[1]["feature"],
        rows_by_rank[1]["importance"],
    ) == ("x", 1)


def test_id_like_categorical_has_zero_importance_even_with_duplicate_rows(spark):
    columns = Features("y", ("x",), ("plot", "city"))
    select_exprs = [
        "id % 50 AS x",
        "id % 50 + 20 * (id % 3) + hash(id) % 20 AS y",
        "string(id) AS plot",
        "id % 3 AS city",
    ]
    homes_df = complete_inputs(
        spark.range(600).union(spark.range(600)).selectExpr(*select_exprs), columns
    )
    forest = fit_model(
        homes_df, columns, with_overrides(SMALL_MODEL_SETTINGS.model, {"name": FOREST})
    ).regressor.ensemble
    x_importance, plot_importance, city_importance = forest.featureImportances.toArray()
    assert plot_importance == 0 and min(x_importance, city_importance) > 0.3


def list_checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def test_boosting_applies_one_tree_per_round_to_cached_residuals_and_tolerates_cache_eviction(
    spark, sold, monkeypatch
):
    monkeypatch.setattr(boosting_curve, "STORED_EVERY", 3)
    settings = BoostingSettings(rounds=7, depth=2, bins=16)
    compute_errors = boosting_curve._errors
    plans = []

    def errors_spy(residuals_df):
        plans.append(physical_plan(residuals_df.select("*")))
        return compute_errors(residuals_df)

    monkeypatch.setattr(boosting_curve, "_errors", errors_spy)
    cached_result = fit_with_early_stopping(
        sold, FEATURES, ["home_id"], settings, seed=1
    )
    assert [plan.count("UDF(") for plan in plans] == [0, 1, 2, 0, 1, 2, 0, 1]
    assert all(plan.count("InMemoryRelation") > plan.count("UDF(") for plan in plans)
    assert (
        max(map(len, cached_result.regressor.edges)) == 15
        and " in {" not in cached_result.regressor.ensemble.toDebugString
    )

    monkeypatch.setattr(
        boosting_curve,
        "_errors",
        lambda df: spark.catalog.clearCache() or compute_errors(df),
    )
    uncached_result = fit_with_early_stopping(
        sold, FEATURES, ["home_id"], settings, seed=1
    )
    assert np.array(uncached_result.errors) == pytest.approx(
        np.array(cached_result.errors)
    )


def test_has_stalled_requires_full_patience_window():
    assert has_stalled([5, 3, 3, 4], 2)
    assert not has_stalled([5, 3, 4, 2.9], 2) and not has_stalled([3, 4], 2)


@pytest.fixture(scope="module")
def full_size(spark, small_tables, odd_tables):
    """Run the built-in jobs with their default settings, in parallel since each is a long sequence of short passes."""
    jobs = {
        FOREST: lambda: training.random_forest_predictions(spark, small_tables),
        BOOSTING: lambda: training.gradient_boosting_predictions(spark, small_tables),
        "curve": lambda: training.boosting_early_stopping(spark, small_tables),
        "stopped": lambda: training.train_with_early_stopping(spark, small_tables),
        "importances": lambda: features.forest_importance(spark, odd_tables),
    }
    return dict(zip(jobs, run_in_parallel(spark, list(jobs.values()))))


@pytest.mark.parametrize("name", [FOREST, BOOSTING])
def test_full_size_challenger_scores_all_complete_rows_and_beats_mean_baseline(
    full_size, small_tables, name
):
    train_rows, holdout_rows = (
        brute_force.filter_complete_rows(read_rows(small_tables, name))
        for name in ("sold_homes", "holdout_homes")
    )
    ids, actual, predicted = map(np.array, zip(*collect_sorted_tuples(full_size[name])))
    assert list(zip(ids, actual)) == sorted(
        (row["home_id"], row["price"]) for row in holdout_rows
    )
    mean_price = np.mean([row["price"] for row in train_rows])
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(mean_price - actual).mean()


def test_full_size_forest_assigns_zero_importance_to_constant_feature(full_size):
    importances = dict(collect_sorted_tuples(full_size["importances"].drop("place")))
    assert importances["waterfront"] == 0 and sum(
        importances.values()
    ) == pytest.approx(1)


def test_full_size_training_error_decreases(full_size):
    curve = collect_dicts(full_size["curve"].orderBy("round_no"))
    train_errors, val_errors = (
        [row[name] for row in curve] for name in ("train_rmse", "validation_rmse")
    )
    assert train_errors == sorted(train_errors, reverse=True)
    assert train_errors[-1] < 0.9 * train_errors[0] < train_errors[1]
    assert len(curve) == 101 or min(val_errors[-10:]) >= val_errors[-11]


def test_reloaded_model_matches_best_round_validation_error(full_size):
    curve = collect_dicts(full_size["curve"].orderBy("round_no"))
    predictions = collect_dicts(full_size["stopped"])
    (best_round,) = (row for row in curve if row["is_best"])
    errors = [
        row["predicted_price"] - row["actual_price"]
        for row in predictions
        if row["row_set"] == "validation"
    ]
    assert len(errors) == best_round["validation_rows"] < len(predictions)
    assert (predictions[0]["best_round"], predictions[0]["last_round"]) == (
        best_round["round_no"],
        len(curve) - 1,
    )
    assert (
        np.sqrt(np.mean(np.square(errors)))
        == pytest.approx(best_round["validation_rmse"])
        == predictions[0]["validation_rmse"]
    )
