"""Gradient boosting with early stopping on a validation set.

MLlib's own boosting can only stop at the first round without improvement and gives its first tree full
weight. Here every tree is shrunk by the learning rate, and early stopping has a configurable patience.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.histograms import Binning, BoostingStep
from plumbline.models.ensembles import to_spark_ensemble
from plumbline.models.growing import STORED_EVERY, TreeGrower, Residuals
from plumbline.models.trees import (
    OutOfFoldTargetEncoder,
    TreeRegressor,
    with_deterministic_layout,
    layout_partition_count,
    vector_columns,
    with_arrays,
)
from plumbline.operators.inputs import LABEL
from plumbline.operators.quantiles import bin_edges
from plumbline.operators.splitting import TRAIN, Split, split_by_key, split_without_key
from plumbline.runtime import create_small_dataframe
from plumbline.settings import BoostingSettings, Features

_IS_TRAIN_COLUMN = "_trains"
_CURVE_SCHEMA = "round_no int, train_rows bigint, validation_rows bigint, train_rmse double, validation_rmse double"


class EarlyStoppingResult(NamedTuple):
    """The best round's model and the train and validation RMSE after each round. Round 0 predicts the mean."""

    regressor: TreeRegressor
    validation_rows: int
    errors: list[tuple[float, float]]
    best_round: int

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve: one row per round with train and validation row counts, RMSE and `is_best`."""
        row_counts = (self.regressor.train_rows, self.validation_rows)
        rows = [
            (round_no, *row_counts, *rmses, round_no == self.best_round)
            for round_no, rmses in enumerate(self.errors)
        ]
        return create_small_dataframe(spark, rows, f"{_CURVE_SCHEMA}, is_best boolean")

    def summary(self) -> dict[str, float]:
        """Return the early stopping metrics for the training record."""
        return {
            "validation_row_count": self.validation_rows,
            "best_round": self.best_round,
            "last_round": len(self.errors) - 1,
            "validation_rmse": self.errors[self.best_round][1],
        }


def split_train_validation(
    inputs_df: DataFrame, key: Sequence[str], settings: BoostingSettings, seed: int
) -> Split:
    """Split into training rows and validation rows (the test side). Without a `key`, rows are identified by content."""
    if key:
        return split_by_key(inputs_df, key, settings.validation_share, seed)
    return split_without_key(inputs_df, settings.validation_share, seed)


def fit_with_early_stopping(
    inputs_df: DataFrame,
    features: Features,
    key: Sequence[str],
    settings: BoostingSettings,
    seed: int,
) -> EarlyStoppingResult:
    """Boost for `settings.rounds`, or until `settings.patience` consecutive rounds fail to improve on the round before them.

    The best round is the earliest with the lowest validation error. Features are quantised once, into exact
    equal-frequency bins over the training rows. Each round then subtracts its tree's predictions from the previous
    residuals, so the cost per round stays constant.
    """
    split = split_train_validation(inputs_df, key, settings, seed)
    encoder = OutOfFoldTargetEncoder.learn(split.side(TRAIN), features)
    edges = bin_edges(
        encoder.join(split.side(TRAIN), features),
        vector_columns(features),
        settings.bins,
    )

    def encode(df: DataFrame) -> DataFrame:
        encoded_splits = encoder.join(
            df.filter(_IS_TRAIN_COLUMN), features
        ), encoder.whole.join(df.filter(f"NOT {_IS_TRAIN_COLUMN}"), features)
        return with_arrays(DataFrame.unionByName(*encoded_splits), features, edges)

    flagged_df = split.rows.withColumn(_IS_TRAIN_COLUMN, col("split_name") == TRAIN)
    row_count = split.train_rows + split.test_rows
    base_score = encoder.whole.overall
    learning_rate = settings.learning_rate
    encoded_df = with_deterministic_layout(
        flagged_df, encode, row_count, _IS_TRAIN_COLUMN
    ).withColumn(LABEL, col(LABEL) - base_score)
    binning = Binning([np.arange(len(feature_edges)) + 0.5 for feature_edges in edges])
    grower = TreeGrower(
        encoded_df, binning, settings, layout_partition_count(row_count)
    )
    trees = []
    with closing(Residuals(grower.blocks(_IS_TRAIN_COLUMN), _errors)) as residuals:
        errors = [residuals.measured]
        while len(errors) <= settings.rounds and not has_stalled(
            [val_rmse for _, val_rmse in errors], settings.patience
        ):
            trees += grower.trees(residuals.blocks)
            updated_blocks = grower.less(
                residuals.blocks,
                [BoostingStep(trees[-1], settings.depth, learning_rate)],
            )
            residuals.move_to(updated_blocks, store=len(errors) % STORED_EVERY == 0)
            errors.append(residuals.measured)

    best_round = min(range(len(errors)), key=lambda round_no: errors[round_no][1])
    # An ensemble needs at least one tree, so if round 0 is best, keep the first tree with weight 0.
    ensemble = to_spark_ensemble(
        inputs_df.sparkSession,
        GBTRegressionModel,
        trees[: best_round or 1],
        [learning_rate] * best_round or [0.0],
        binning,
    )
    regressor = TreeRegressor(encoder.whole, ensemble, base_score, edges)
    return EarlyStoppingResult(regressor, split.test_rows, errors, best_round)


def has_stalled(errors: Sequence[float], patience: int) -> bool:
    """Return whether none of the last `patience` errors improves on the error that precedes them."""
    return len(errors) > patience and min(errors[-patience:]) >= errors[-patience - 1]


def _errors(blocks: DataFrame) -> tuple[float, float]:
    """Return the train and validation RMSE."""
    rmse_exprs = [
        f"sqrt(sum(IF({condition}, squares, NULL)) / sum(IF({condition}, rows, NULL)))"
        for condition in ("trains", "NOT trains")
    ]
    return tuple(blocks.selectExpr(*rmse_exprs).collect()[0])
