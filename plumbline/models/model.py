"""A fitted model with its feature contract: fitting by name, scoring, saving and loading."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.errors import ArtifactError, SettingsError
from plumbline.functions.metrics import regression_metrics
from plumbline.functions.names import column, quoted
from plumbline.models.boosting_curve import fit_with_early_stopping
from plumbline.models.linear import (
    PREDICTION_COLUMN,
    LinearRegressor,
    build_training_designs,
)
from plumbline.models.trees import TreeRegressor
from plumbline.operators.imputation import (
    FillValues,
    impute_missing,
    compute_fill_values,
)
from plumbline.operators.inputs import LABEL, ModelRows
from plumbline.settings import BOOSTING, FOREST, LINEAR, RIDGE, Features, ModelSettings
from plumbline.sources import files

CONTRACT_FILE = "contract.json"
_CONTRACT_FIELD_TYPES = {
    "model_name": str,
    "model_path": str,
    "target_column": str,
    "numeric_feature_columns": list,
    "categorical_feature_columns": list,
}
_REGRESSOR_CLASSES = {
    LINEAR: LinearRegressor,
    RIDGE: LinearRegressor,
    FOREST: TreeRegressor,
    BOOSTING: TreeRegressor,
}


@dataclass(frozen=True)
class Model:
    """A regressor and its feature columns. With `fills`, it also accepts rows with missing values and imputes them.

    `stopping` holds the early-stopping summary, and is only populated on a freshly fitted model.
    """

    name: str
    features: Features
    regressor: LinearRegressor | TreeRegressor
    fills: FillValues | None = None
    stopping: Mapping[str, float] = field(default_factory=dict)

    def rows_of(self, df: DataFrame, *, labelled: bool) -> ModelRows:
        """Validate `df` against the model's columns and split it into usable and unusable rows."""
        return ModelRows(
            df, self.features, labelled=labelled, gaps=self.fills is not None
        )

    def predict(self, input_df: DataFrame) -> DataFrame:
        """Add `PREDICTION_COLUMN` to usable rows."""
        imputed_df = (
            impute_missing(input_df, self.features, [self.fills])
            if self.fills
            else input_df
        )
        return self.regressor.predict(imputed_df, self.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Return the usable rows with `predicted_<target>` appended.

        The target column, if present, is renamed to `actual_<target>` and moved just before the prediction.
        """
        target = self.features.target
        actual_cols = (
            [column(target).alias(f"actual_{target}")] if target in df.columns else []
        )
        passthrough_cols = [quoted(name) for name in df.columns if name != target]
        predictions_df = self.predict(self.rows_of(df, labelled=False).usable())
        return predictions_df.select(
            *passthrough_cols,
            *actual_cols,
            col(PREDICTION_COLUMN).alias(f"predicted_{target}"),
        )

    def measure(self, input_df: DataFrame) -> dict[str, Any]:
        """Compute `evaluated_row_count`, `mae`, `rmse` and `r2` on usable, labelled rows."""
        return (
            self.predict(input_df)
            .agg(*regression_metrics(LABEL, PREDICTION_COLUMN))
            .collect()[0]
            .asDict()
        )

    def contract(self) -> dict[str, Any]:
        """Return the model name, target and feature lists, as saved with the model and included in stage records."""
        return {
            "model_name": self.name,
            "target_column": self.features.target,
            "numeric_feature_columns": list(self.features.numeric),
            "categorical_feature_columns": list(self.features.categorical),
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, replacing any existing one.

        The regressor is written to a new subdirectory and the contract that points to it is replaced last, so readers
        never see a partially written model.
        """
        fit_subdir = f"fit-{uuid.uuid4().hex}"
        self.regressor.save(spark, f"{model_dir}/{fit_subdir}")
        fill_values = self.fills._asdict() if self.fills else None
        files.write_json(
            spark,
            f"{model_dir}/{CONTRACT_FILE}",
            {**self.contract(), "model_path": fit_subdir, "fills": fill_values},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        """Load a saved model, raising an error if it is missing, unreadable or has an incomplete contract."""
        contract = files.read_json(spark, f"{model_dir}/{CONTRACT_FILE}", "model")
        invalid_fields = sorted(
            name
            for name, expected_type in _CONTRACT_FIELD_TYPES.items()
            if not isinstance(contract.get(name), expected_type)
        )
        if invalid_fields:
            raise ArtifactError(
                f"The model at {model_dir} lacks part of its contract: {', '.join(invalid_fields)}"
            )
        name, fit_subdir, target, numeric, categorical = (
            contract[field_name] for field_name in _CONTRACT_FIELD_TYPES
        )
        try:
            features = Features(target, tuple(numeric), tuple(categorical))
            regressor = _REGRESSOR_CLASSES[name].load(
                spark, f"{model_dir}/{fit_subdir}"
            )
            fill_values = (
                FillValues(**contract["fills"]) if contract.get("fills") else None
            )
        except (
            KeyError,
            TypeError,
            SettingsError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise ArtifactError(f"The model at {model_dir} is unreadable.") from error
        if not regressor.fits(features):
            raise ArtifactError(
                f"The model at {model_dir} was not fitted on the features in its contract."
            )
        return cls(name, features, regressor, fill_values)


def select_training_rows(
    df: DataFrame, features: Features, settings: ModelSettings
) -> ModelRows:
    """Select the rows to train on. Ridge imputes and needs only the label; other models need every numeric feature."""
    return ModelRows(df, features, gaps=settings.name == RIDGE)


def fit_model(
    input_df: DataFrame,
    features: Features,
    settings: ModelSettings,
    key_columns: Sequence[str] = (),
) -> Model:
    """Fit the model named in `settings` on the usable rows from `select_training_rows`.

    Early stopping selects its validation rows by `key_columns`.
    """
    if settings.name == BOOSTING and settings.boosting.early_stopping:
        result = fit_with_early_stopping(
            input_df, features, key_columns, settings.boosting, settings.seed
        )
        return Model(BOOSTING, features, result.regressor, stopping=result.summary())
    if settings.name in (FOREST, BOOSTING):
        return Model(
            settings.name, features, TreeRegressor.fit(input_df, features, settings)
        )
    if settings.name == LINEAR:
        (design,) = build_training_designs(input_df, features, scale_levels=True)
        return Model(LINEAR, features, LinearRegressor.solve(design))
    (fill_values,) = compute_fill_values(input_df, features)
    (design,) = build_training_designs(
        impute_missing(input_df, features, [fill_values]), features, scale_levels=False
    )
    return Model(
        RIDGE,
        features,
        LinearRegressor.solve(design, settings.ridge_alpha),
        fill_values,
    )
