"""Streaming recovery tests: rows arrive out of order in micro-batches, and jobs fail between a write and its commit."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from plumbline.housing import FEATURES
from plumbline.plans import model_stages
from plumbline.queries import files_sql, listings_sql, streams, streams_sql
from plumbline.sources.landing import FileStore
from plumbline.sources.tables import open_table
from plumbline.streaming import modelling, raw_data
from plumbline.streaming.job import read_parquet_stream
from tests.brute_force import DenseLinearModel, filter_complete_rows, number
from tests.support import (
    assert_tables_equal,
    only,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def interrupted(spark, odd_tables, tmp_path):
    def run_with_restart(table_name: str, build_job, first_part: int = 40):
        table = pq.read_table(f"{odd_tables}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        table = table.take(
            random.Random(1).sample(range(table.num_rows), table.num_rows)
        )
        midpoint = (first_part + table.num_rows) // 2
        input_dir.mkdir()
        pq.write_table(table[:first_part], input_dir / "0.parquet")
        pq.write_table(table[first_part:midpoint], input_dir / "1.parquet")
        job = build_job(read_parquet_stream(spark, str(input_dir), files_per_batch=1))

        def write_then_fail(batch_df, batch_id):
            job.store_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        with pytest.raises(Exception, match="stopped on purpose"):
            replace(job, store_batch=write_then_fail).catch_up()
        pq.write_table(table[midpoint:], input_dir / "2.parquet")
        return build_job(
            read_parquet_stream(spark, str(input_dir), files_per_batch=1)
        ).catch_up()

    return run_with_restart


def test_files_are_ingested_exactly_once(spark, run, interrupted, odd_tables):
    manifest_df = interrupted(
        "source_files",
        lambda stream_df: raw_data.build_file_ingestion_job(run, stream_df),
        first_part=5,
    )
    expected = run_sql(odd_tables, streams_sql.FILE_MANIFEST)
    assert_tables_equal(manifest_df.select(expected.column_names), expected)
    raw_df = run.open("streams/ingest/raw").rows.drop("load_no")
    assert_tables_equal(raw_df, run_sql(odd_tables, files_sql.CSV_RECORDS))
    stored_manifest_df = FileStore(spark, run.path("streams/ingest/store")).manifest()
    assert_tables_equal(
        stored_manifest_df.select("file_name"),
        manifest_df.filter("status = 'landed'").select("file_name"),
    )


def test_rows_are_transformed_exactly_once(run, interrupted, odd_tables):
    model_ready_df = interrupted(
        "listings_raw",
        lambda stream_df: raw_data.build_row_transformation_job(
            run, stream_df, ["row_id"]
        ),
    )
    assert_tables_equal(
        model_ready_df, run_sql(odd_tables, listings_sql.MODEL_READY_ROWS)
    )
    rejected_df = run.open("streams/transform/set_aside").rows.drop(
        "outcome", "load_no"
    )
    assert_tables_equal(rejected_df, run_sql(odd_tables, listings_sql.REJECTED_ROWS))
    batch_counts_df = run.spark.read.json(
        run.path("streams/transform/batch_counts"), multiLine=True
    )
    expected = run_sql(odd_tables, listings_sql.OVERALL_RETENTION)
    assert batch_counts_df.count() == 3
    assert collect_sorted_tuples(
        batch_counts_df.groupBy().sum(*expected.column_names[:4])
    ) == collect_sorted_tuples(expected.drop_columns("drop_rate"))


def test_daily_quality_includes_late_arriving_rows(run, interrupted, odd_tables):
    daily_df = interrupted(
        "listings_raw",
        lambda stream_df: raw_data.daily_quality(run, stream_df, "received_at"),
    )
    assert collect_sorted_tuples(daily_df) == collect_sorted_tuples(
        run_sql(odd_tables, streams_sql.DAILY_VIOLATIONS)
    )


def test_duplicates_are_detected_after_restart(spark, run, interrupted, odd_tables):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    duplicate_groups_df = interrupted(
        "listings_raw",
        lambda stream_df: raw_data.build_duplicate_detection_job(
            run, stream_df, "row_id", "received_at"
        ),
    )
    assert_tables_equal(
        duplicate_groups_df, run_sql(odd_tables, streams_sql.DUPLICATE_GROUPS)
    )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )


def test_monthly_prices_include_late_arriving_sales(run, interrupted, odd_tables):
    monthly_df = interrupted(
        "listings_raw", lambda stream_df: raw_data.monthly_prices(run, stream_df)
    )
    assert_tables_equal(monthly_df, run_sql(odd_tables, streams_sql.CITY_MONTH_PRICES))


def test_monthly_metrics_count_each_prediction_once(run, interrupted, odd_tables):
    monthly_df = interrupted(
        "prediction_log", lambda stream_df: modelling.monthly_metrics(run, stream_df)
    )
    assert_tables_equal(monthly_df, run_sql(odd_tables, streams_sql.MONTHLY_METRICS))


def test_scoring_upserts_latest_valid_request_per_property(
    spark, run, interrupted, odd_tables
):
    model = DenseLinearModel(filter_complete_rows(read_rows(odd_tables, "sold_homes")))
    expected = {}
    invalid_count = 0
    requests = read_rows(odd_tables, "score_requests")
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        parsed_row = (
            row | {name: number(row[name]) for name in FEATURES.numeric} | {"price": 0}
        )
        if row["property_id"] is None or not filter_complete_rows([parsed_row]):
            invalid_count += 1
        else:
            price = pytest.approx(model.predict([parsed_row])[0])
            expected[row["property_id"]] = (
                row["property_id"],
                row["request_id"],
                row["requested_at"],
                price,
            )

    uninterrupted_df = streams.stream_score_upsert(spark, odd_tables)
    assert collect_sorted_tuples(uninterrupted_df) == sorted(expected.values())
    model_stages.train(run, open_table(spark, odd_tables, "sold_homes"))
    order_by = ["requested_at", "request_id"]
    latest_df = interrupted(
        "score_requests",
        lambda stream_df: modelling.build_latest_predictions_job(
            run, stream_df, "property_id", order_by
        ),
    )
    assert_tables_equal(latest_df.select(uninterrupted_df.columns), uninterrupted_df)
    assert run.open("streams/scoring/set_aside").rows.count() == invalid_count


@pytest.mark.parametrize("first_part", [0, 1])
def test_incremental_refit_matches_batch_fit(run, interrupted, odd_tables, first_part):
    model = interrupted(
        "sold_homes",
        lambda stream_df: modelling.build_linear_refit_job(run, stream_df),
        first_part,
    )
    expected = DenseLinearModel(
        filter_complete_rows(read_rows(odd_tables, "sold_homes"))
    )
    weights = dict(zip(expected.names, expected.weights))
    assert model.regressor.coefficients(FEATURES) == pytest.approx(
        weights, rel=1e-7, abs=1e-6
    )


def test_final_model_is_evaluated_on_holdout_set(spark, tables):
    train_rows, holdout_rows = (
        filter_complete_rows(read_rows(tables, name))
        for name in ("sold_homes", "holdout_homes")
    )
    model = DenseLinearModel(train_rows)
    expected_counts = {
        "train_row_count": len(train_rows),
        "encoded_feature_count": len(model.names),
    }
    expected_counts["evaluated_row_count"] = len(holdout_rows)
    assert only(streams.stream_linear_refit(spark, tables)) == pytest.approx(
        expected_counts | model.measure(holdout_rows)
    )
