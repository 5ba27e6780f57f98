"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from plumbline.errors import SettingsError
from plumbline.housing import FEATURES, RUN_SETTINGS, TRANSFORM_SETTINGS
from plumbline.models.linear import LinearRegressor
from plumbline.models.model import Model
from plumbline.operators import csv_files, lookup
from plumbline.operators.levels import LevelTable
from plumbline.operators.prepare import classify_rows, kept_rows
from plumbline.plans import data_stages, end_to_end
from plumbline.plans.run import Run
from plumbline.queries import files, files_sql, listings, prediction_errors
from plumbline.runtime import new_work_dir, get_checkpoint_dir
from plumbline.sources.tables import open_table, read_table
from tests.support import assert_tables_equal, physical_plan, run_sql


@pytest.fixture
def unaided(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", physical_plan(df)))


def test_transform_parses_once_prunes_columns_and_avoids_shuffles(spark, small_tables):
    valid_df = kept_rows(
        classify_rows(
            read_table(spark, small_tables, "listings_raw"),
            TRANSFORM_SETTINGS,
            ["row_id"],
        )
    )
    plan = physical_plan(valid_df)
    assert count_shuffles(valid_df) == 0 and "Python" not in plan
    assert len(re.findall(r"try_cast\(price#\d+ as double\)", plan)) == 1
    assert "street" not in plan and "country" not in plan


def test_scoring_shuffles_only_when_weights_exceed_broadcast_threshold(
    unaided, small_tables, monkeypatch
):
    weights = LevelTable.of_entries(unaided, [(0, "a", 1.0), (1, "b", 1.0)], FEATURES)
    model = Model(
        "linear_regression", FEATURES, LinearRegressor(0.0, [1.0] * 15, weights, 2, 1)
    )
    requests_df = read_table(unaided, small_tables, "score_requests")
    assert count_shuffles(model.score(requests_df)) == 0
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    plan = physical_plan(model.score(requests_df))
    assert "Broadcast" not in plan and re.search(
        r"Exchange hashpartitioning\(_level_0#\d+, _salt#", plan
    )


def test_landed_files_are_parsed_once_without_shuffling_content(
    unaided, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(csv_files, "LARGEST_FILE_BYTES", 0)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(
            unaided._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    end_to_end.prepare_files(
        Run(unaided, str(tmp_path), RUN_SETTINGS),
        read_table(unaided, odd_tables, "source_files"),
    )
    shuffle_inputs = [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]
    assert shuffle_inputs and not any(
        "content" in columns or "_block" in columns for columns in shuffle_inputs
    )
    assert sum("regexp_extract_all(content" in plan for plan in plans) == 1


def test_quarantine_writes_tables_without_shuffling_valid_rows(
    unaided, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, path):
        shuffle_counts.append(count_shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    raw_table = open_table(unaided, odd_tables, "listings_raw")
    data_stages.quarantine(
        Run(unaided, str(tmp_path), RUN_SETTINGS), raw_table, "row_id"
    )
    assert shuffle_counts == [0, 0]


def test_sparse_lookup_join_is_exact_despite_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "_FILTER_WORDS", 1)
    df = spark.range(900).selectExpr("nullif(id % 700, 3) AS key", "id")
    lookup_df = spark.range(200).selectExpr("nullif(3 * id, 6) AS key", "-id AS value")
    assert_tables_equal(
        lookup.join_sparse_lookup(df, lookup_df, ["key"]),
        df.join(lookup_df, "key", "left"),
    )


def test_building_record_parsing_plan_triggers_no_jobs(unaided, odd_tables):
    source_df = read_table(unaided, odd_tables, "source_files")
    sc = unaided.sparkContext
    joined_df = source_df.join(source_df.select("file_name").distinct(), "file_name")
    sc.setJobGroup("planning", "")
    csv_files.parse_named_records(joined_df, ["price"])
    sc.setJobGroup("", "")
    assert not sc.statusTracker().getJobIdsForGroup("planning")


def test_full_row_lookup_pushes_down_key_filter(spark, small_tables):
    assert "PushedFilters: [In(row_id" in physical_plan(
        listings.non_positive_price_rows(spark, small_tables)
    )


def test_error_reports_use_column_pruning_and_partial_aggregation(spark, small_tables):
    plan = physical_plan(prediction_errors.worst_cities_by_error(spark, small_tables))
    assert (
        "partial_avg" in plan and "sqft_living" not in plan and "scored_at" not in plan
    )


def test_splitting_file_into_blocks_preserves_record_numbers(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(csv_files, "BLOCK_RECORDS", 5)
    assert_tables_equal(
        files.load_csv_records(spark, odd_tables),
        run_sql(odd_tables, files_sql.CSV_RECORDS),
    )


def test_parsing_large_input_does_not_shuffle_records(spark):
    files_df = spark.range(10**10).selectExpr(
        "string(id) AS file_name", "string(id) AS content"
    )
    assert count_shuffles(csv_files.parse_data_records(files_df)) == 0


def test_work_dir_uses_configured_cluster_checkpoint_dir():
    def make_cluster_session(**conf):
        sc = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    checkpoint_dirs = []
    assert new_work_dir(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session())
