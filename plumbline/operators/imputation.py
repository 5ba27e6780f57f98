"""Imputation of missing model inputs with exact medians and modes from the training data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, when

from plumbline.functions.numbers import element_at_sql
from plumbline.operators.columns import unpivot_columns
from plumbline.operators.inputs import categorical_input_columns, numeric_input_columns
from plumbline.operators.quantiles import exact_percentiles
from plumbline.runtime import run_in_parallel
from plumbline.settings import Features


class FillValues(NamedTuple):
    """The median of each numeric feature and mode of each categorical feature; None if it had no training values."""

    medians: Sequence[float | None] = ()
    modes: Sequence[str | None] = ()


def compute_medians(
    inputs: DataFrame, features: Features, folds: int | None = None
) -> list[list[float | None]]:
    """Compute the numeric feature medians: one list, or with `folds`, one per fold using the other folds' rows."""
    counts = _value_counts(inputs, numeric_input_columns(features), folds)
    medians = exact_percentiles(
        counts, "value", {"fill": 0.5}, by=["model_no", "position"], weight="count"
    )
    return _group_by_model(medians, len(features.numeric), folds)


def compute_modes(
    inputs: DataFrame, features: Features, folds: int | None = None
) -> list[list[str | None]]:
    """Compute the most frequent non-blank level of each categorical feature, choosing the smallest on ties.

    Folds are handled as in `compute_medians`.
    """
    if not features.categorical:
        return [[] for _ in range(folds or 1)]
    counts = _value_counts(inputs, categorical_input_columns(features), folds).filter(
        "value != ''"
    )
    totals = counts.groupBy("model_no", "position", "value").agg(
        F.sum("count").alias("rows")
    )
    modes = totals.groupBy("model_no", "position").agg(
        expr("min(struct(-rows, value)).value AS fill")
    )
    return _group_by_model(modes, len(features.categorical), folds)


def compute_fill_values(
    inputs: DataFrame, features: Features, folds: int | None = None
) -> list[FillValues]:
    """Compute medians and modes in parallel. All folds share the same two scans."""
    jobs = [
        lambda: compute_medians(inputs, features, folds),
        lambda: compute_modes(inputs, features, folds),
    ]
    return [
        FillValues(*stats) for stats in zip(*run_in_parallel(inputs.sparkSession, jobs))
    ]


def impute_missing(
    inputs: DataFrame,
    features: Features,
    fill_values: Sequence[FillValues],
    index_expr: str = "0",
) -> DataFrame:
    """Impute null numeric values and blank levels. `index_expr` selects the `fill_values` entry for each row."""
    imputed = {}
    for name, medians in zip(
        numeric_input_columns(features), zip(*(fill.medians for fill in fill_values))
    ):
        imputed[name] = expr(f"coalesce({name}, {element_at_sql(medians, index_expr)})")
    for name, modes in zip(
        categorical_input_columns(features), zip(*(fill.modes for fill in fill_values))
    ):
        mode = get(lit([mode or "" for mode in modes]), expr(index_expr))
        imputed[name] = when(col(name) == "", mode).otherwise(col(name))
    return inputs.withColumns(imputed)


def explode_training_folds(df: DataFrame, folds: int) -> DataFrame:
    """Replicate each row for every `model_no` that trains on it, which is every fold except its own `fold`."""
    replicated = df.withColumn("model_no", explode(lit(list(range(folds)))))
    return replicated.filter("model_no != fold")


def _value_counts(
    inputs: DataFrame, columns: Sequence[str], folds: int | None
) -> DataFrame:
    if folds is None:
        return unpivot_columns(inputs, columns).withColumns(
            {"model_no": lit(0), "count": lit(1)}
        )
    return explode_training_folds(
        unpivot_columns(inputs, columns, "fold")
        .groupBy("fold", "position", "value")
        .count(),
        folds,
    )


def _group_by_model(
    fills_df: DataFrame, num_features: int, folds: int | None
) -> list[list]:
    fill_by_key = {
        (row.model_no, row.position): row.fill
        for row in fills_df.select("model_no", "position", "fill").collect()
    }
    return [
        [fill_by_key.get((model_no, position)) for position in range(num_features)]
        for model_no in range(folds or 1)
    ]
