"""Error analysis over the log of past predictions."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.metrics import regression_metrics
from plumbline.housing import REVIEW_SETTINGS
from plumbline.operators import diagnostics
from plumbline.operators.history import MODEL_KEY
from plumbline.operators.profiling import histogram
from plumbline.plans.business_review import ERROR_BINS
from plumbline.runtime import checkpoint
from plumbline.sources.tables import read_table

PRICE_COLUMNS = ("actual_price", "predicted_price")


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the signed, absolute and percentage error of every logged prediction."""
    predictions_df = read_table(spark, folder, "prediction_log").select(
        "prediction_id", *MODEL_KEY, *PRICE_COLUMNS
    )
    return diagnostics.with_errors(predictions_df, *PRICE_COLUMNS)


def regression_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each past run and model."""
    return (
        _errors(spark, folder, "run_id")
        .groupBy(MODEL_KEY)
        .agg(*regression_metrics(*PRICE_COLUMNS))
    )


def worst_cities_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's ten cities with the highest MAE, among cities with at least five sales."""
    return diagnostics.worst_segments(
        _errors(spark, folder, "city"), "city", by=["model_name"]
    )


def largest_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's ten largest prediction errors, with the attributes of each home."""
    errors_df = _errors(spark, folder, *REVIEW_SETTINGS.context)
    top_errors_df = diagnostics.largest_errors(
        errors_df, ["prediction_id"], by=["model_name"]
    )
    output_columns = [
        "prediction_id",
        *PRICE_COLUMNS,
        "absolute_error",
        "ape_percent",
        *REVIEW_SETTINGS.context,
    ]
    return top_errors_df.select("model_name", "place", *output_columns)


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of each model's signed errors with 30 equal-width bins."""
    errors_df = checkpoint(_errors(spark, folder).select("model_name", "signed_error"))
    return histogram(errors_df, "signed_error", ERROR_BINS, by=["model_name"])


def prediction_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum across actual and predicted prices for each run and model."""
    ranges_df = diagnostics.combined_value_range(
        read_table(spark, folder, "prediction_log"), *PRICE_COLUMNS, by=MODEL_KEY
    )
    return ranges_df.withColumnsRenamed({"low": "min_price", "high": "max_price"})


def errors_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each model overpredicts or underpredicts, by city and actual price quartile."""
    errors_df = checkpoint(
        _errors(spark, folder, "city").drop(
            "prediction_id", "predicted_price", "ape_percent"
        )
    )
    band_errors_df = diagnostics.errors_by_quantile_band(
        errors_df, "actual_price", "city", by=["model_name"]
    )
    return band_errors_df.withColumnRenamed("band", "price_band")


def _errors(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return the valid predictions, deduplicated and with error columns added.

    Rows with the same ID are exact duplicates, so deduplicating on the selected columns is sufficient.
    """
    predictions_df = read_table(spark, folder, "prediction_log").select(
        "prediction_id", "model_name", *PRICE_COLUMNS, *columns
    )
    return diagnostics.with_errors(predictions_df.distinct(), *PRICE_COLUMNS)
