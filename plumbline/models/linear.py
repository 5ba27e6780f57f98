"""Least-squares and ridge regressors on numeric and one-hot encoded categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnotnull

from plumbline.functions.numbers import element_at_sql
from plumbline.models import least_squares
from plumbline.models.designs import Design, build_designs
from plumbline.models.reduced_rows import merge, reduce_rows
from plumbline.operators.columns import column_name_at
from plumbline.operators.inputs import categorical_input_columns, numeric_input_columns
from plumbline.operators.levels import LevelTable, join_level_tables, value_columns
from plumbline.runtime import create_small_dataframe
from plumbline.settings import Features
from plumbline.sources import files

PREDICTION_COLUMN = "_prediction"


@dataclass(frozen=True)
class LinearRegressor:
    """A linear model with weights on the original feature scale, in feature order. Unseen levels have weight 0."""

    intercept: float
    number_weights: Sequence[float]
    level_weights: LevelTable
    train_rows: int
    iterations: int

    @classmethod
    def solve(cls, design: Design, penalty: float = 0.0) -> LinearRegressor:
        """Minimise the sum of squared errors plus `penalty` times the sum of squared, scaled weights."""
        return cls(*least_squares.solve(design, penalty))

    def coefficient_table(self, features: Features) -> DataFrame:
        """Return the `coefficient` of each encoded `feature`, named by its numeric column or as 'column=level'."""
        numeric_rows = list(zip(features.numeric, self.number_weights))
        levels_df = self._named_levels(features)
        return create_small_dataframe(
            levels_df.sparkSession, numeric_rows, "feature string, coefficient double"
        ).union(levels_df)

    def coefficients(self, features: Features) -> dict[str, float]:
        """Collect the coefficients to the driver, sorted by feature name. Intended for small models."""
        return dict(
            sorted(
                [
                    *zip(features.numeric, self.number_weights),
                    *self._named_levels(features).collect(),
                ]
            )
        )

    def encoded_count(self, features: Features) -> int:
        """Return the number of encoded features."""
        return len(features.numeric) + sum(self.level_weights.counts)

    def encoded_names(self, features: Features) -> list[str]:
        """Return the sorted names of the encoded features."""
        return list(self.coefficients(features))

    def fits(self, features: Features) -> bool:
        """Return whether the weights match the number of numeric and categorical features."""
        shape = (len(self.number_weights), len(self.level_weights.counts))
        return shape == (len(features.numeric), len(features.categorical))

    def predict(self, input_df: DataFrame, features: Features) -> DataFrame:
        """Add `PREDICTION_COLUMN` to inputs that have no missing values."""
        return predict_with_selected_regressor(input_df, features, [self], "0")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the level weights as a table and the other fields as JSON, which preserves full precision."""
        record = vars(self) | {"level_weights": self.level_weights.save(model_dir)}
        files.write_json(spark, f"{model_dir}/weights.json", record)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearRegressor:
        """Load a regressor written by `save`."""
        record = files.read_json(spark, f"{model_dir}/weights.json", "model's weights")
        return cls(
            **record
            | {
                "level_weights": LevelTable.load(
                    spark, model_dir, record["level_weights"]
                )
            }
        )

    def _named_levels(self, features: Features) -> DataFrame:
        return self.level_weights.rows.select(
            concat_ws("=", column_name_at(features.categorical), "level"), "value"
        )


def build_training_designs(
    input_df: DataFrame,
    features: Features,
    *,
    scale_levels: bool,
    model_no: str = "0",
    num_models: int = 1,
) -> list[Design]:
    """Build one design per model in a single pass over labelled inputs that have no missing values.

    The `model_no` column assigns each row to one of `num_models` models.
    """
    return build_designs(
        merge(reduce_rows(input_df, features, model_no), features),
        features,
        scale_levels,
        num_models,
    )


def predict_with_selected_regressor(
    input_df: DataFrame,
    features: Features,
    regressors: Sequence[LinearRegressor],
    index_col: str,
) -> DataFrame:
    """Add `PREDICTION_COLUMN` from the regressor that `index_col` selects, plus `<categorical input>_seen` flags.

    This uses only arithmetic and lookups, so it needs no shuffle as long as the weights are small enough to broadcast.
    """
    terms = [
        element_at_sql([regressor.intercept for regressor in regressors], index_col)
    ]
    for name, weights in zip(
        numeric_input_columns(features),
        zip(*(regressor.number_weights for regressor in regressors)),
    ):
        terms.append(f"{name} * {element_at_sql(weights, index_col)}")
    terms += [f"coalesce({weight_col}, 0D)" for weight_col in value_columns(features)]
    seen_flags = {
        f"{name}_seen": isnotnull(weight_col)
        for name, weight_col in zip(
            categorical_input_columns(features), value_columns(features)
        )
    }
    joined_df = join_level_tables(
        [regressor.level_weights for regressor in regressors],
        input_df,
        features,
        index_col,
    )
    return joined_df.withColumns(
        {PREDICTION_COLUMN: expr(" + ".join(terms)), **seen_flags}
    )
