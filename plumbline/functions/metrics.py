"""Per-row prediction errors and aggregate regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

from plumbline.functions.names import column


def residuals(actual: str, predicted: str) -> dict[str, Column]:
    """Return signed (predicted minus actual), absolute and percentage errors. The last is null if actual is 0."""
    error = column(predicted) - column(actual)
    return {
        "signed_error": error,
        "absolute_error": F.abs(error),
        "ape_percent": try_divide(100 * F.abs(error), column(actual)),
    }


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return batch- and streaming-compatible aggregates for `evaluated_row_count`, `mae`, `rmse` and `r2`.

    R-squared is null for fewer than two rows. If the actual value is constant, it is 1 for a perfect fit, else 0.
    """
    actual_col = column(actual)
    error = column(predicted) - actual_col
    row_count = count(error)
    mse = avg(error * error)
    r2 = (
        when(row_count < 2, None)
        .when(F.min(actual_col) == F.max(actual_col), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(actual_col)))
    )
    return [
        row_count.alias("evaluated_row_count"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]
