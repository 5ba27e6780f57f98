"""Tests for tree training on binned rows, which must match MLlib when no random sampling is involved."""

from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor

from plumbline.functions.histograms import Binning
from plumbline.models import growing, trees
from plumbline.models.linear import PREDICTION_COLUMN
from plumbline.models.model import fit_model
from plumbline.operators.inputs import LABEL, complete_inputs
from plumbline.runtime import checkpoint
from plumbline.settings import (
    BOOSTING,
    FOREST,
    BoostingSettings,
    Features,
    ForestSettings,
    ModelSettings,
)
from tests.support import collect_sorted_tuples

FEATURES = Features("y", ("x", "mostly_zero"), ("city", "state"))


@pytest.fixture(scope="module")
def homes(spark):
    rng = np.random.default_rng(1)
    x, mostly_zero, city, state = (
        rng.random(901),
        rng.normal(size=901).clip(0),
        *rng.integers(0, 5, (2, 901)),
    )
    y = (
        9 * x**2
        + 3 * mostly_zero
        + 4 * (city == 2)
        - 5 * (state == 3)
        + rng.normal(size=901)
    )
    columns = {
        "id": np.arange(901),
        "x": x,
        "mostly_zero": mostly_zero,
        "city": city,
        "state": state,
        "y": y,
    }
    return checkpoint(
        complete_inputs(spark.createDataFrame(pa.table(columns)), FEATURES)
    )


def predictions(predictions_df) -> dict[int, float]:
    return dict(collect_sorted_tuples(predictions_df.select("id", PREDICTION_COLUMN)))


@pytest.mark.parametrize("shuffled", [False, True])
def test_boosting_on_binned_rows_matches_mllib(homes, monkeypatch, shuffled):
    monkeypatch.setattr(trees, "SMALL_TASK_ROWS", 400)
    if shuffled:
        monkeypatch.setattr(growing, "FETCHED_CELLS", 0)
        monkeypatch.setattr(growing, "SEARCH_CELLS", 100)
    encoder = trees.OneHotLevelEncoder.learn(homes, FEATURES)
    train_df = checkpoint(
        trees.with_deterministic_layout(
            homes, lambda df: encoder.with_arrays(df, FEATURES), 901
        )
    )
    model = trees.grow(
        train_df,
        ModelSettings(BOOSTING, boosting=BoostingSettings(rounds=2, depth=7, bins=16)),
    )

    vectors_df = encoder.with_vector(homes, FEATURES)
    column_params = {
        "featuresCol": trees.VECTOR_COLUMN,
        "labelCol": LABEL,
        "predictionCol": PREDICTION_COLUMN,
    }
    # MLlib fits twice the residual, so halve the step size to match.
    mllib_gbt = GBTRegressor(
        maxIter=2,
        stepSize=0.05,
        maxDepth=7,
        maxBins=16,
        minInstancesPerNode=20,
        **column_params
    )
    expected = predictions(mllib_gbt.fit(vectors_df).transform(vectors_df))
    assert predictions(model.transform(vectors_df)) == pytest.approx(expected, rel=1e-9)


def test_forest_trained_on_two_rows_predicts_within_label_range(homes):
    train_df = homes.filter("id < 2").withColumn(LABEL, homes.id + 100.0)
    model = fit_model(
        train_df, FEATURES, ModelSettings(FOREST, forest=ForestSettings(trees=50))
    )
    assert all(
        100 <= price <= 101 for price in predictions(model.predict(train_df)).values()
    )


def test_binned_rows_use_one_byte_per_feature(homes):
    encoder = trees.OneHotLevelEncoder.learn(homes, FEATURES)
    binning = Binning([np.linspace(0, 1, 254), np.array([0.5])], [5, 10])
    blocks = (
        growing.TreeGrower(
            encoder.with_arrays(homes, FEATURES), binning, ForestSettings(), 1
        )
        .blocks()
        .collect()
    )
    assert sum(len(block.codes) for block in blocks) == 901 * len(FEATURES.columns)


def test_forest_uses_one_pass_per_level_for_all_bootstrap_samples(homes, monkeypatch):
    passes = []
    original_best_splits = growing.TreeGrower._best_splits
    monkeypatch.setattr(
        growing.TreeGrower,
        "_best_splits",
        lambda *args: passes.append(1) or original_best_splits(*args),
    )
    train_df = (
        trees.OneHotLevelEncoder.learn(homes, FEATURES)
        .with_arrays(homes, FEATURES)
        .coalesce(1)
    )
    grower = growing.TreeGrower(
        train_df,
        Binning([np.linspace(0, 1, 31)] * 2, [5, 10]),
        ForestSettings(depth=3),
        1,
    )
    sample_sizes = np.array(
        [tree["count"][0] for tree in grower.trees(grower.blocks(), 200, seed=42)]
    )
    assert len(passes) == 3
    assert sample_sizes.mean() == pytest.approx(
        901, rel=0.01
    ) and sample_sizes.std() == pytest.approx(901**0.5, rel=0.2)


def test_forest_importances_find_predictive_level_in_high_cardinality_column(
    spark, monkeypatch
):
    features = Features("y", ("x",), ("city",))
    indicator_counts = []
    original_grow = trees.grow

    def spy_grow(df, settings):
        indicator_counts.append(len(df.first()[growing.INDICATORS]))
        return original_grow(df, settings)

    monkeypatch.setattr(trees, "grow", spy_grow)
    select_exprs = [
        "hash(id) AS x",
        "IF(id < 50, 9, 1) AS y",
        "IF(id < 50, 'dear', string(id)) AS city",
    ]
    train_df = complete_inputs(spark.range(3000).selectExpr(*select_exprs), features)
    importances_df = trees.forest_importances(
        train_df, features, ForestSettings(trees=20), seed=1
    )
    assert collect_sorted_tuples(importances_df.filter("importance > 0")) == [
        ("city_dear", 1.0, 1)
    ] and indicator_counts == [1]


def test_boosting_coalesces_small_input_without_changing_tree(homes):
    train_df = checkpoint(
        trees.OneHotLevelEncoder.learn(homes, FEATURES)
        .with_arrays(homes, FEATURES)
        .repartition(4)
    )
    grower = growing.TreeGrower(
        train_df,
        Binning([np.linspace(0, 1, 31)] * 2, [5, 10]),
        BoostingSettings(depth=3),
        4,
    )
    with closing(growing.Residuals(grower.blocks())) as residuals:
        assert residuals.blocks.rdd.getNumPartitions() == 1
        assert (
            grower.trees(residuals.blocks)[0].tolist()
            == grower.trees(grower.blocks())[0].tolist()
        )


def test_boosting_caches_residuals_periodically_without_changing_predictions(
    homes, monkeypatch
):
    cache_flags = []
    original_move_to = growing.Residuals.move_to

    def spy_move_to(residuals, blocks, store):
        cache_flags.append(store)
        original_move_to(residuals, blocks, store)

    monkeypatch.setattr(growing.Residuals, "move_to", spy_move_to)
    encoder = trees.OneHotLevelEncoder.learn(homes, FEATURES)
    train_df = checkpoint(
        trees.with_deterministic_layout(
            homes, lambda df: encoder.with_arrays(df, FEATURES), 901
        )
    )
    settings = ModelSettings(
        BOOSTING, boosting=BoostingSettings(rounds=12, depth=2, bins=16)
    )
    periodic_cache_model = trees.grow(train_df, settings)
    assert cache_flags == [True, False, False, True]

    monkeypatch.setattr(trees, "CACHED_EVERY", 1)
    vectors_df = encoder.with_vector(homes, FEATURES)
    assert predictions(periodic_cache_model.transform(vectors_df)) == predictions(
        trees.grow(train_df, settings).transform(vectors_df)
    )


@pytest.mark.parametrize("fetched_cells", [0, growing.FETCHED_CELLS])
def test_forest_retains_histograms_except_at_last_level(
    homes, monkeypatch, fetched_cells
):
    histogram_counts = []
    original_best_splits = growing.TreeGrower._best_splits

    def spy_best_splits(*args):
        splits = original_best_splits(*args)
        rows = (splits if fetched_cells else splits.toArrow()).to_pylist()
        histogram_counts.append(sum(bool(row["counts"] or row["sums"]) for row in rows))
        return splits

    monkeypatch.setattr(growing, "FETCHED_CELLS", fetched_cells)
    monkeypatch.setattr(growing.TreeGrower, "_best_splits", spy_best_splits)
    train_df = (
        trees.OneHotLevelEncoder.learn(homes, FEATURES)
        .with_arrays(homes, FEATURES)
        .coalesce(1)
    )
    grower = growing.TreeGrower(
        train_df,
        Binning([np.linspace(0, 1, 31)] * 2, [5, 10]),
        ForestSettings(depth=3),
        1,
    )
    assert [len(tree) for tree in grower.trees(grower.blocks(), 5, seed=42)] == [15] * 5
    assert histogram_counts == [5, 5, 0]


def test_boosting_uses_one_partition_per_core_up_to_size_limit(spark):
    num_cores = spark.sparkContext.defaultParallelism
    for blocks_per_core, expected_partitions in [(4, num_cores), (10, 2 * num_cores)]:
        num_blocks = blocks_per_core * num_cores
        blocks_df = spark.range(num_blocks, numPartitions=num_blocks).selectExpr(
            "1000000 AS rows"
        )
        with closing(growing.Residuals(blocks_df)) as residuals:
            assert (residuals.blocks.rdd.getNumPartitions(), residuals.measured) == (
                expected_partitions,
                num_blocks,
            )


@pytest.mark.parametrize("own_limit", [None, "32m"])
def test_arrow_batch_limit_is_restored_after_all_overlapping_fits_finish_or_fail(
    own_session, own_limit
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    blocks_df = own_session.range(2).toDF("rows")
    if own_limit:
        own_session.conf.set(conf_key, own_limit)
    first = growing.Residuals(blocks_df)
    second = growing.Residuals(blocks_df)
    first.close()
    with pytest.raises(ZeroDivisionError):
        growing.Residuals(blocks_df, lambda _: 1 / 0)
    assert own_session.conf.get(conf_key) == "2m"
    second.close()
    assert own_session.conf.get(conf_key, None) == own_limit
