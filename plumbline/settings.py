"""Run configuration: column roles, data quality rules, train/test split and model settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any, TypeVar

import yaml

from plumbline.errors import SettingsError

LINEAR = "linear_regression"
RIDGE = "ridge"
FOREST = "random_forest"
BOOSTING = "hist_gradient_boosting"
MODEL_NAMES = (LINEAR, RIDGE, FOREST, BOOSTING)

Section = TypeVar("Section")


@dataclass(frozen=True)
class QualityRules:
    """Required columns and value-level validation rules for raw string data."""

    required: tuple[str, ...]
    non_empty: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    datetime: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    warn_non_positive: tuple[str, ...] = ()
    warn_constant: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TransformSettings:
    """Settings for transforming raw string rows into model-ready rows.

    `compound` is a column with two tokens, such as a state and a postal code, that is split into
    `compound_parts`. `drop` removes output columns, including derived ones. With `finite_only`, rows that
    contain NaN or infinity are rejected instead of passed downstream.
    """

    target: str
    date: str
    compound: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    compound_parts: tuple[str, ...] = ("state", "zipcode")
    date_parts: tuple[str, ...] = ("sale_year", "sale_month", "sale_day")
    drop_non_positive_target: bool = True
    finite_only: bool = False

    def __post_init__(self) -> None:
        if len(self.compound_parts) != 2 or len(self.date_parts) != 3:
            raise SettingsError(
                "compound_parts takes two names and date_parts takes three."
            )

    @property
    def derived_columns(self) -> list[str]:
        """The columns derived from the compound and date columns."""
        return [*self.compound_parts, *self.date_parts]

    @property
    def output_columns(self) -> list[str]:
        """The model-ready columns, deduplicated and in output order."""
        unique_columns = dict.fromkeys(
            [*self.numeric, *self.categorical, *self.derived_columns, self.target]
        )
        return [name for name in unique_columns if name not in self.drop]


@dataclass(frozen=True)
class SplitSettings:
    """The test set fraction, the number of cross-validation folds, and the random seed for both."""

    test_share: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise SettingsError(
                f"test_share must lie between 0 and 1, not at {self.test_share}."
            )
        if self.folds < 2:
            raise SettingsError("Cross-validation takes at least two folds.")


@dataclass(frozen=True)
class Features:
    """A model's target column and feature columns."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.numeric:
            raise SettingsError("A model needs at least one numeric feature.")
        if len({self.target, *self.columns}) != len(self.columns) + 1:
            raise SettingsError(
                "The target and the features must all be different columns."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns, numeric ones first."""
        return (*self.numeric, *self.categorical)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use bootstrap samples and consider every feature at each split."""

    trees: int = 200
    depth: int = 8
    bins: int = 32
    leaf_rows: int = 1


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared error loss. Depth 5 allows 32 leaves.

    With `early_stopping`, a `validation_share` fraction of the rows is held out for validation. Training stops once
    the validation error has not improved for `patience` rounds, and the model from the best round is kept.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    depth: int = 5
    bins: int = 255
    leaf_rows: int = 20
    early_stopping: bool = False
    validation_share: float = 0.1
    patience: int = 10

    def __post_init__(self) -> None:
        if min(self.rounds, self.patience) < 1:
            raise SettingsError(
                "Boosting takes at least one round, and a patience of at least one."
            )


@dataclass(frozen=True)
class ModelSettings:
    """The model type to fit, and the hyperparameters for each type."""

    name: str = LINEAR
    seed: int = 42
    ridge_alpha: float = 1.0
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if self.name not in MODEL_NAMES:
            raise SettingsError(
                f"Unknown model {self.name!r}; choose from {', '.join(MODEL_NAMES)}."
            )
        if self.ridge_alpha < 0:
            raise SettingsError("ridge_alpha cannot be negative.")


@dataclass(frozen=True)
class ReviewSettings:
    """Settings for the review reports.

    Reports segment rows by the string column `category` and the numeric column `number`, and show the `context`
    columns next to individual errors. Their forests are larger than the saved model's, for more stable rankings.
    """

    category: str
    number: str
    context: tuple[str, ...] = ()
    candidate_forest: ForestSettings = ForestSettings(trees=300)
    importance_forest: ForestSettings = ForestSettings(trees=300)


@dataclass(frozen=True)
class RunSettings:
    """The configuration for all stages of a run, excluding table paths."""

    rules: QualityRules
    transform: TransformSettings
    features: Features
    review: ReviewSettings
    split: SplitSettings = SplitSettings()
    model: ModelSettings = ModelSettings()


def with_overrides(defaults: Section, overrides: Mapping[str, Any]) -> Section:
    """Return `defaults` with nested `overrides` applied. Unknown keys and invalid types raise `SettingsError`."""
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(defaults)}
    )
    if unknown_keys:
        raise SettingsError(f"Unknown settings: {', '.join(unknown_keys)}.")
    changes = {
        name: _coerce_setting(getattr(defaults, name), value, name)
        for name, value in overrides.items()
    }
    return replace(defaults, **changes)


def load_settings(path: str, defaults: RunSettings) -> RunSettings:
    """Load overrides from a YAML file and apply them to `defaults`."""
    try:
        overrides = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SettingsError(f"Cannot read the settings in {path}: {error}") from error
    return _coerce_setting(defaults, overrides or {}, path)


def _coerce_setting(default: Any, value: Any, name: str) -> Any:
    """Coerce a raw value to the type of the default that it overrides."""
    match default, value:
        case _, Mapping() if is_dataclass(default):
            return with_overrides(default, value)
        case Mapping(), Mapping():
            return {str(key): str(item) for key, item in value.items()}
        case tuple(), list() | tuple():
            return tuple(str(item) for item in value)
        case float(), int() if not isinstance(value, bool):
            return float(value)
        case _ if type(value) is type(default):
            return value
    raise SettingsError(f"The setting {name} cannot be {value!r}.")
