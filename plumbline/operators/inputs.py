"""Derivation of model input columns from a source table.

Input columns are appended and the source columns are left unchanged. Numeric inputs are doubles, null if missing.
Categorical inputs are trimmed strings, empty if blank. Source columns may be typed or strings.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnotnull, lit, when

from plumbline.functions.cells import all_simple_decimals, strip_whitespace, to_number
from plumbline.functions.names import column, quoted
from plumbline.functions.numbers import finite_or_null
from plumbline.operators.columns import (
    column_name_at,
    require_columns,
    unpivot_columns,
    with_columns_evaluated_once,
)
from plumbline.operators.prepare import (
    REASON_COLUMNS,
    first_failing_column,
    with_raw_value,
)
from plumbline.settings import Features

LABEL = "_label"


def numeric_input_columns(features: Features) -> list[str]:
    """Return the numeric input column names, in feature order."""
    return [f"_number_{position}" for position in range(len(features.numeric))]


def categorical_input_columns(features: Features) -> list[str]:
    """Return the categorical input column names, in feature order."""
    return [f"_level_{position}" for position in range(len(features.categorical))]


@dataclass(frozen=True)
class ModelRows:
    """Splits a table into rows that a model can use and rows to quarantine.

    A usable row has a label if `labelled` is set, no missing numeric features unless `gaps` is set, and no nulls
    in the `also_needed` columns.
    """

    table: DataFrame
    features: Features
    labelled: bool = True
    gaps: bool = False
    also_needed: Sequence[str] = ()

    def __post_init__(self) -> None:
        require_columns(
            self.table,
            [*self._numbers(), *self.features.categorical, *self.also_needed],
            "model's input",
        )

    def usable(self) -> DataFrame:
        """Return the usable rows with their input columns."""
        return self._with_inputs(self.table).filter(self._is_usable())

    def set_aside(self) -> DataFrame:
        """Return the unusable rows unchanged, each with its first failing column and that column's raw value."""
        required, candidates = self._needed(), self.table
        if self._numbers().keys() <= self._text_columns():
            prefilters = [
                ~all_simple_decimals(self._numbers()),
                *(column(name).isNull() for name in self.also_needed),
            ]
            candidates = candidates.filter(reduce(operator.or_, prefilters))
        unusable = self._with_inputs(candidates).filter(~self._is_usable())
        failed_column = first_failing_column(
            {source: isnotnull(name) for source, name in required.items()}
        )
        return with_raw_value(unusable, failed_column, list(required)).select(
            *map(quoted, self.table.columns), *REASON_COLUMNS
        )

    def _numbers(self) -> dict[str, str]:
        """Map each numeric source column to its input column."""
        label = {self.features.target: LABEL} if self.labelled else {}
        return (
            dict(zip(self.features.numeric, numeric_input_columns(self.features)))
            | label
        )

    def _needed(self) -> dict[str, str]:
        """Return the columns that must be non-null, keyed by the source column to report on failure."""
        required_numeric = {
            source: name
            for source, name in self._numbers().items()
            if name == LABEL or not self.gaps
        }
        return {name: quoted(name) for name in self.also_needed} | required_numeric

    def _is_usable(self) -> Column:
        return expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self._needed().values())
            or "true"
        )

    def _text_columns(self) -> set[str]:
        return {name for name, dtype in self.table.dtypes if dtype == "string"}

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        numeric_columns = self._numbers()
        string_columns = self._text_columns()
        parsed = {
            name: to_number(source)
            for source, name in numeric_columns.items()
            if source in string_columns
        }
        inputs = {
            name: finite_or_null(name if name in parsed else source)
            for source, name in numeric_columns.items()
        }
        for source, name in zip(
            self.features.categorical, categorical_input_columns(self.features)
        ):
            inputs[name] = (
                strip_whitespace(source)
                if source in string_columns
                else coalesce(column(source).cast("string"), lit(""))
            )
        return with_columns_evaluated_once(df, parsed).withColumns(inputs)


def complete_inputs(df: DataFrame, features: Features) -> DataFrame:
    """Return the rows that have a label and all numeric features, with their input columns."""
    return ModelRows(df, features).usable()


def all_inputs(df: DataFrame, features: Features) -> DataFrame:
    """Return all rows with their input columns, including rows with missing values."""
    return ModelRows(df, features, labelled=False, gaps=True).usable()


def to_sparse_entries(
    inputs: DataFrame, features: Features, *keep_columns: str
) -> DataFrame:
    """Unpivot the inputs into sparse entries: one `position`, `level` and `value` per row and feature column.

    Numeric features have an empty level. Categorical features are one-hot encoded, with the zeros omitted.
    """
    values = [
        *numeric_input_columns(features),
        *(lit(1.0) for _ in features.categorical),
    ]
    entries = unpivot_columns(
        inputs, values, *keep_columns, *categorical_input_columns(features)
    )
    cases = "".join(
        f" WHEN {position} THEN {name}"
        for position, name in enumerate(
            categorical_input_columns(features), len(features.numeric)
        )
    )
    level = expr(f"CASE position{cases} ELSE '' END" if cases else "''")
    return entries.select(*keep_columns, "position", level.alias("level"), "value")


def is_numeric_entry(features: Features) -> Column:
    """Return whether an entry belongs to a numeric feature."""
    return col("position") < len(features.numeric)


def encoded_feature_name(features: Features, separator: str) -> Column:
    """Return an entry's encoded feature name: its column name, followed by `separator` and the level if categorical."""
    level = when(~is_numeric_entry(features), col("level"))
    return concat_ws(separator, column_name_at(features.columns), level).alias(
        "feature"
    )
