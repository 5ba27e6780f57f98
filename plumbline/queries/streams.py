"""Streaming jobs that process all currently available data in their source table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.housing import FEATURES, RUN_SETTINGS
from plumbline.operators.inputs import complete_inputs
from plumbline.plans import model_stages
from plumbline.plans.run import Run
from plumbline.runtime import create_small_dataframe
from plumbline.sources.tables import open_table, read_table, table_path
from plumbline.streaming import modelling, raw_data
from plumbline.streaming.job import read_parquet_stream


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, checksum and validate files as they arrive, and return the manifest."""
    job = raw_data.build_file_ingestion_job(
        Run.fresh(spark, RUN_SETTINGS), _read_stream(spark, folder, "source_files")
    )
    return job.catch_up().select(
        "file_name", "status", "size_bytes", "sha256", "record_count"
    )


def stream_transform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Transform incoming listings into model-ready rows with exactly-once semantics."""
    listings_df = _read_stream(spark, folder, "listings_raw")
    return raw_data.build_row_transformation_job(
        Run.fresh(spark, RUN_SETTINGS), listings_df, ["row_id"]
    ).catch_up()


def stream_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings that violate each type of quality rule, grouped by date received."""
    job = raw_data.daily_quality(
        Run.fresh(spark, RUN_SETTINGS),
        _read_stream(spark, folder, "listings_raw"),
        "received_at",
    )
    return job.catch_up().withColumnsRenamed(
        {
            "non_empty_rows": "blank_rows",
            "numeric_rows": "non_numeric_rows",
            "datetime_rows": "bad_date_rows",
            "positive_rows": "not_positive_rows",
            "warn_non_positive_rows": "non_positive_price_rows",
            "warn_constant_rows": "other_country_rows",
        }
    )


def stream_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Detect duplicate listings, no matter how long after the first occurrence they arrive."""
    listings_df = _read_stream(spark, folder, "listings_raw")
    return raw_data.build_duplicate_detection_job(
        Run.fresh(spark, RUN_SETTINGS), listings_df, "row_id", "received_at"
    ).catch_up()


def stream_city_month_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain sale counts and price aggregates per city and sale month, including listings that arrive months late."""
    return raw_data.monthly_prices(
        Run.fresh(spark, RUN_SETTINGS), _read_stream(spark, folder, "listings_raw")
    ).catch_up()


def stream_score_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming requests with the saved linear model and upsert the latest prediction for each property."""
    run = Run.fresh(spark, RUN_SETTINGS)
    model_stages.train(run, open_table(spark, folder, "sold_homes"))
    requests_df = _read_stream(spark, folder, "score_requests")
    job = modelling.build_latest_predictions_job(
        run, requests_df, "property_id", newest_by=["requested_at", "request_id"]
    )
    return job.catch_up().select(
        "property_id", "request_id", "requested_at", "predicted_price"
    )


def stream_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Track each model's MAE, RMSE and R-squared per month as predictions are logged."""
    return modelling.monthly_metrics(
        Run.fresh(spark, RUN_SETTINGS), _read_stream(spark, folder, "prediction_log")
    ).catch_up()


def stream_linear_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the linear model as sales arrive and evaluate the final model on the holdout set."""
    model = modelling.build_linear_refit_job(
        Run.fresh(spark, RUN_SETTINGS), _read_stream(spark, folder, "sold_homes")
    ).catch_up()
    metrics = model.measure(
        complete_inputs(read_table(spark, folder, "holdout_homes"), FEATURES)
    )
    return create_small_dataframe(
        spark,
        [
            (
                model.regressor.train_rows,
                len(model.regressor.encoded_names(FEATURES)),
                *metrics.values(),
            )
        ],
        """train_row_count bigint, encoded_feature_count int, evaluated_row_count bigint,
           mae double, rmse double, r2 double""",
    )


def _read_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(folder, table_name))
