"""Compare each built-in job that has a SQL equivalent against DuckDB, on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.queries import (
    features,
    features_sql,
    files,
    files_sql,
    listings,
    listings_sql,
    past_runs,
    past_runs_sql,
    prediction_errors,
    prediction_errors_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_tables_equal, run_sql

REFERENCE_SQL_BY_JOB = {
    files.ingest_source_files: files_sql.INGEST_STATUSES,
    files.file_manifest: files_sql.MANIFEST_ENTRIES,
    files.check_required_columns: files_sql.MISSING_COLUMNS,
    files.load_csv_records: files_sql.CSV_RECORDS,
    files.validate_source_files: files_sql.FILE_VALIDATION_RESULTS,
    files.infer_csv_types: files_sql.CSV_COLUMN_TYPES,
    files.export_model_ready_csv: files_sql.EXPORTED_TEXT,
    files.rerun_after_stop: files_sql.FILES_ACROSS_TWO_RUNS,
    listings.validate_listings: listings_sql.VALIDATION_REPORT,
    listings.validate_by_rule_table: listings_sql.RULE_TABLE_RESULTS,
    listings.quarantine_invalid_rows: listings_sql.QUARANTINE_REASONS,
    listings.duplicate_rows: listings_sql.DUPLICATE_ROWS,
    listings.transform_listings: listings_sql.MODEL_READY_ROWS,
    listings.transform_custom_settings: listings_sql.CUSTOM_MODEL_READY_ROWS,
    listings.rejected_listings: listings_sql.REJECTED_ROWS,
    listings.retention: listings_sql.OVERALL_RETENTION,
    listings.append_new_deliveries: listings_sql.DELIVERY_RETENTION,
    listings.coerce_raw_types: listings_sql.COERCED_ROWS,
    listings.explore_raw_listings: listings_sql.RAW_COLUMN_PROFILE,
    listings.non_positive_price_rows: listings_sql.FIRST_NON_POSITIVE_PRICES,
    listings.quality_summary: listings_sql.QUALITY_COUNTS,
    listings.raw_value_counts: listings_sql.COMMON_RAW_VALUES,
    listings.top_cities: listings_sql.CITY_RANKINGS,
    statistics.describe_numeric_columns: statistics_sql.NUMERIC_SUMMARY,
    statistics.feature_inventory: statistics_sql.FEATURE_PROFILE,
    statistics.price_by_city: statistics_sql.CITY_PRICES,
    statistics.price_by_bedrooms: statistics_sql.BEDROOM_PRICES,
    statistics.price_histograms: statistics_sql.PRICE_BINS,
    statistics.correlation_matrix: statistics_sql.PAIR_CORRELATIONS,
    statistics.covariance_matrix: statistics_sql.PAIR_COVARIANCES,
    statistics.target_correlation: statistics_sql.PRICE_CORRELATIONS,
    statistics.split_train_test: statistics_sql.SPLIT_ASSIGNMENTS,
    statistics.assign_cv_folds: statistics_sql.FOLD_ASSIGNMENTS,
    features.vectorize_features: features_sql.SPARSE_ENTRIES,
    features.preprocess_features: features_sql.PREPROCESSED_ENTRIES,
    features.apply_saved_preprocessing: features_sql.PREPARED_REQUESTS,
    features.standardize_numeric_features: features_sql.Z_SCORES,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.impute_mode: features_sql.MODE_IMPUTED,
    features.f_regression_scores: features_sql.F_STATISTICS,
    features.mutual_information_binned: features_sql.BINNED_MUTUAL_INFORMATION,
    features.feature_consensus_rank: features_sql.CONSENSUS_SHORTLIST,
    features.top_features: features_sql.BEST_FEATURES_BY_METHOD,
    training.unscorable_requests: training_sql.UNUSABLE_REQUESTS,
    training.score_with_reloaded_model: training_sql.AREA_AND_CITY_PREDICTIONS,
    prediction_errors.prediction_residuals: prediction_errors_sql.RESIDUALS,
    prediction_errors.regression_metrics_by_run: prediction_errors_sql.RUN_METRICS,
    prediction_errors.worst_cities_by_error: prediction_errors_sql.WORST_CITIES,
    prediction_errors.largest_misses: prediction_errors_sql.LARGEST_ERRORS,
    prediction_errors.error_histogram: prediction_errors_sql.ERROR_BINS,
    prediction_errors.prediction_range: prediction_errors_sql.PRICE_RANGES,
    prediction_errors.errors_by_price_band: prediction_errors_sql.PRICE_BAND_ERRORS,
    past_runs.metrics_history: past_runs_sql.ALL_METRICS,
    past_runs.upsert_latest_metrics: past_runs_sql.LATEST_METRICS,
    past_runs.check_model_artifacts: past_runs_sql.ARTIFACT_STATUSES,
    past_runs.reconcile_split_counts: past_runs_sql.SPLIT_RECONCILIATION,
    past_runs.model_health: past_runs_sql.MODEL_SIZES_AND_METRICS,
    past_runs.feature_readiness: past_runs_sql.MODEL_FEATURE_COUNTS,
    past_runs.choose_model_per_run: past_runs_sql.BEST_MODELS_PER_RUN,
    streams.stream_ingest_files: streams_sql.FILE_MANIFEST,
    streams.stream_transform_listings: listings_sql.MODEL_READY_ROWS,
    streams.stream_quality_by_day: streams_sql.DAILY_VIOLATIONS,
    streams.stream_duplicate_rows: streams_sql.DUPLICATE_GROUPS,
    streams.stream_city_month_prices: streams_sql.CITY_MONTH_PRICES,
    streams.stream_error_metrics: streams_sql.MONTHLY_METRICS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs four at a time, since query planning dominates runtime on tables this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["job"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            lambda job, tables_dir: job(spark, tables_dir).toArrow(), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, tables, job):
    assert_tables_equal(
        results[job, tables].result(), run_sql(tables, REFERENCE_SQL_BY_JOB[job])
    )
