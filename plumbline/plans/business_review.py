"""Recurring business review of a completed run: row retention, market statistics and model error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plumbline.functions.cells import is_blank
from plumbline.functions.names import column, quoted
from plumbline.models.model import CONTRACT_FILE
from plumbline.operators.diagnostics import (
    combined_value_range,
    largest_errors,
    with_errors,
    worst_segments,
)
from plumbline.operators.profiling import (
    clean_category_column,
    histogram,
    linear_and_log_histograms,
    segment_stats,
    value_counts,
)
from plumbline.operators.quantiles import exact_percentiles
from plumbline.plans.data_stages import MODEL_READY_TABLE
from plumbline.plans.exploration import summarize_raw_quality
from plumbline.plans.model_stages import MODELS, PREDICTIONS, load_model
from plumbline.plans.run import Run, record_file
from plumbline.runtime import create_small_dataframe
from plumbline.sources.tables import open_parquet

TARGET_BINS, ERROR_BINS = 40, 30

_MODEL_HEALTH_SCHEMA = """model_name string, train_row_count bigint, test_row_count bigint, encoded_feature_count bigint,
    mae double, rmse double, r2 double"""


def review(run: Run) -> dict[str, DataFrame]:
    """Write all business review reports from the run's stored outputs; 'summary' is the executive summary."""
    record_names = ["transform", run.of_model("training"), run.of_model("metrics")]
    model_file = f"{run.of_model(MODELS)}/{CONTRACT_FILE}"
    run.require(
        MODEL_READY_TABLE,
        run.of_model(PREDICTIONS),
        model_file,
        *map(record_file, record_names),
    )
    transform_record, training_record, metrics = map(run.read_record, record_names)
    target = load_model(run).features.target
    review_settings = run.settings.review
    raw_df = open_parquet(run.spark, transform_record["input_path"]).rows
    model_ready_df = run.open(MODEL_READY_TABLE).rows
    errors_df = load_prediction_errors(run)

    comparison_columns = [f"actual_{target}", f"predicted_{target}"]
    key_columns = transform_record["key_columns"]
    error_report_columns = [
        "place",
        *key_columns,
        *comparison_columns,
        "absolute_error",
        "ape_percent",
        *review_settings.context,
    ]
    column_changes = {
        name: lit(", ".join(transform_record[name]))
        for name in ("derived_columns", "drop_columns")
    }
    model_health_row = (
        *(
            training_record[name]
            for name in (
                "model_name",
                "train_row_count",
                "test_row_count",
                "encoded_feature_count",
            )
        ),
        *(metrics[name] for name in ("mae", "rmse", "r2")),
    )
    return run.write_reports(
        "business_review",
        summary=lambda: _executive_summary(
            raw_df, model_ready_df, transform_record, metrics, review_settings.category
        ),
        data_quality=lambda: summarize_raw_quality(raw_df, run.settings).withColumns(
            column_changes
        ),
        target_histograms=lambda: linear_and_log_histograms(
            model_ready_df, target, TARGET_BINS
        ),
        target_by_category=lambda: segment_stats(
            clean_category_column(model_ready_df, review_settings.category),
            review_settings.category,
            target,
        ),
        target_by_number=lambda: segment_stats(
            model_ready_df, review_settings.number, target
        ),
        error_histogram=lambda: histogram(errors_df, "signed_error", ERROR_BINS),
        worst_segments=lambda: worst_segments(errors_df, review_settings.category),
        largest_misses=lambda: largest_errors(errors_df, key_columns).select(
            *map(quoted, error_report_columns)
        ),
        prediction_range=lambda: combined_value_range(errors_df, *comparison_columns),
        model_health=lambda: create_small_dataframe(
            run.spark, [model_health_row], _MODEL_HEALTH_SCHEMA
        ),
    )


def load_prediction_errors(run: Run) -> DataFrame:
    """Load the stored predictions of the run's model and add error columns."""
    target = run.settings.features.target
    predictions_df = run.open(run.of_model(PREDICTIONS)).rows
    return with_errors(predictions_df, f"actual_{target}", f"predicted_{target}")


def _executive_summary(
    raw_df: DataFrame,
    model_ready_df: DataFrame,
    transform_record: dict,
    metrics: dict,
    category_column: str,
) -> DataFrame:
    target = transform_record["target_column"]
    top_category = value_counts(
        raw_df.filter(~is_blank(category_column)), column(category_column), top=1
    ).first()
    quantiles = {f"median_{target}": 0.5, f"p90_{target}": 0.9}
    return exact_percentiles(model_ready_df, target, quantiles).select(
        lit(metrics["model_name"]).alias("model_name"),
        lit(transform_record["input_row_count"]).cast("bigint").alias("raw_rows"),
        lit(transform_record["output_row_count"]).cast("bigint").alias("retained_rows"),
        lit(transform_record["dropped_row_count"]).cast("bigint").alias("dropped_rows"),
        lit(
            transform_record["dropped_row_count"] / transform_record["input_row_count"]
        ).alias("drop_rate"),
        lit(metrics["evaluated_row_count"]).cast("bigint").alias("evaluated_rows"),
        *(
            lit(metrics[name]).cast("double").alias(name)
            for name in ("mae", "rmse", "r2")
        ),
        *map(quoted, quantiles),
        lit(top_category and top_category.cell_value)
        .cast("string")
        .alias(f"top_{category_column}"),
        lit(top_category and top_category.row_count)
        .cast("bigint")
        .alias(f"top_{category_column}_count"),
    )
