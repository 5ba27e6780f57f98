"""Reduce training rows to sufficient statistics for least squares: one weighted row per combination of levels.

A reduced table has `model_no`, the categorical inputs, `rows`, the numeric inputs and label, and an offset for each
numeric input and the label. A cell (one combination of levels) is represented by its row count, `rows`, and its mean.
The mean is stored as one of the cell's rows plus the offset, which preserves precision for columns far from zero.
Within-cell deviations are pooled across all cells as the R factor of a QR decomposition, whose rows have `rows` = 0.
No values are squared. Reduced tables from different tasks, folds or batches can be unioned and reduced again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from plumbline.functions.products import cell_means_and_factor
from plumbline.operators.inputs import (
    LABEL,
    categorical_input_columns,
    numeric_input_columns,
)
from plumbline.settings import Features


def dense_columns(features: Features) -> list[str]:
    """Return the numeric input columns followed by the label column."""
    return [*numeric_input_columns(features), LABEL]


def reduced_schema(features: Features) -> str:
    """Return the DDL schema of a reduced table."""
    dense_fields = [
        f"{name}{suffix} double"
        for suffix in ("", "_offset")
        for name in dense_columns(features)
    ]
    return ", ".join(
        [
            "model_no long",
            *(f"{name} string" for name in categorical_input_columns(features)),
            "rows double",
            *dense_fields,
        ]
    )


def reduce_rows(
    input_df: DataFrame, features: Features, model_no: str = "0"
) -> DataFrame:
    """Reduce each partition of labelled inputs with no missing values, grouped by the `model_no` column."""
    columns = [
        f"bigint({model_no}) AS model_no",
        *categorical_input_columns(features),
        "1D AS rows",
        *dense_columns(features),
    ]
    return _reduce_partitions(input_df.selectExpr(*columns), features)


def merge(reduced_df: DataFrame, features: Features) -> DataFrame:
    """Repartition the partial aggregates by cell and reduce again. R-factor rows may go to any partition."""
    cell_key = ["model_no", *categorical_input_columns(features)]
    partitioned_df = reduced_df.repartition(
        *cell_key, when(col("rows") == 0, col(LABEL))
    )
    return _reduce_partitions(partitioned_df.sortWithinPartitions(*cell_key), features)


def _reduce_partitions(df: DataFrame, features: Features) -> DataFrame:
    reduce_batches = partial(
        cell_means_and_factor,
        numbers=dense_columns(features),
        levels=categorical_input_columns(features),
    )
    return df.mapInArrow(reduce_batches, reduced_schema(features))
