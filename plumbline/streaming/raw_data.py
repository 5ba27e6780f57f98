"""Streaming jobs that ingest source files and transform, validate and aggregate raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    month,
    octet_length,
    sha2,
    size,
    when,
    year,
)

from plumbline.functions import csv_text
from plumbline.functions.cells import to_number, to_timestamp
from plumbline.functions.digests import row_digest
from plumbline.functions.numbers import is_finite
from plumbline.operators.checks import (
    ERROR_KINDS,
    WARNING_KINDS,
    get_required_columns,
    with_violation_flags,
)
from plumbline.operators.columns import with_columns_evaluated_once
from plumbline.operators.csv_files import (
    missing_columns,
    parse_records_with_shape,
    with_header,
)
from plumbline.operators.prepare import (
    classify_rows,
    kept_rows,
    select_quarantined_rows,
)
from plumbline.operators.profiling import clean_category_column
from plumbline.plans.data_stages import transform_and_write
from plumbline.plans.run import Run
from plumbline.runtime import run_in_parallel
from plumbline.sources.files import write_json
from plumbline.sources.landing import FAILED, LANDED, FileStore
from plumbline.sources.loads import LOAD_NO, AppendTable, UpsertTable
from plumbline.streaming.job import StreamJob, materialize_aggregate


def build_file_ingestion_job(
    run: Run, source_files_df: DataFrame
) -> StreamJob[DataFrame]:
    """Land files with a valid header, append their records to the raw table, and maintain a manifest of all files."""
    job_dir = run.path("streams/ingest")
    required_columns = get_required_columns(run.settings.rules)

    def validate_files(files_df: DataFrame) -> DataFrame:
        has_content = col("content") != ""
        has_valid_header = size(missing_columns(required_columns)) == 0
        return with_header(files_df).withColumns(
            {
                "status": when(has_valid_header, LANDED)
                .when(has_content, "bad_header")
                .otherwise(FAILED),
                "size_bytes": when(has_content, octet_length("content")).cast("bigint"),
                "sha256": when(has_content, sha2("content", 256)),
                "record_count": when(
                    has_valid_header, size(csv_text.records(col("content"))) - 1
                ).cast("bigint"),
            }
        )

    file_store = FileStore(run.spark, f"{job_dir}/store")
    raw_table = AppendTable(
        run.spark,
        f"{job_dir}/raw",
        parse_records_with_shape(source_files_df, required_columns).schema,
    )
    manifest_schema = validate_files(source_files_df).drop("content", "header").schema
    manifest_table = UpsertTable(
        run.spark, f"{job_dir}/manifest", manifest_schema, ["file_name"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = validate_files(batch_df)
        jobs = [
            partial(
                file_store.land, files_df.filter(col("status") == LANDED), batch_id
            ),
            partial(
                raw_table.write,
                parse_records_with_shape(batch_df, required_columns),
                batch_id,
            ),
        ]
        run_in_parallel(batch_df.sparkSession, jobs)
        manifest_table.upsert(files_df.drop("content", "header"), batch_id)

    return StreamJob(job_dir, source_files_df, write_batch, manifest_table.read)


def build_row_transformation_job(
    run: Run, raw_df: DataFrame, key_columns: Sequence[str]
) -> StreamJob[DataFrame]:
    """Append each micro-batch's model-ready and quarantined rows to their tables, and record its row counts."""
    job_dir = run.path("streams/transform")
    settings = run.settings.transform
    classified_df = classify_rows(raw_df, settings, key_columns)
    model_ready_table = AppendTable(
        run.spark, f"{job_dir}/model_ready", kept_rows(classified_df).schema
    )
    quarantine_table = AppendTable(
        run.spark,
        f"{job_dir}/set_aside",
        select_quarantined_rows(classified_df, key_columns).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writers = [
            partial(table.write, load_no=batch_id)
            for table in (model_ready_table, quarantine_table)
        ]
        counts = transform_and_write(batch_df, settings, key_columns, *writers)
        write_json(
            run.spark,
            f"{job_dir}/batch_counts/{batch_id}.json",
            {"batch_no": batch_id, **counts},
        )

    return StreamJob(
        job_dir, raw_df, write_batch, lambda: model_ready_table.read().drop(LOAD_NO)
    )


def daily_quality(
    run: Run, raw_df: DataFrame, received_col: str
) -> StreamJob[DataFrame]:
    """Maintain the `row_count` and the number of rows violating each kind of rule (`<kind>_rows`) per `received_day`."""
    by_day = with_violation_flags(raw_df, run.settings.rules).groupBy(
        col(received_col).cast("date").alias("received_day")
    )
    violation_counts = [
        count_if(f"breaks_{kind}").alias(f"{kind}_rows")
        for kind in (*ERROR_KINDS, *WARNING_KINDS)
    ]
    return materialize_aggregate(
        run,
        "daily_quality",
        by_day.agg(count("*").alias("row_count"), *violation_counts),
        ["received_day"],
    )


def build_duplicate_detection_job(
    run: Run, raw_df: DataFrame, key_col: str, received_col: str
) -> StreamJob[DataFrame]:
    """Track each group of duplicate rows with its count (`copies`) and its min and max key and received time.

    The state holds a digest and five aggregates per distinct row; only groups with duplicates are written out.
    """
    hashed_df = with_columns_evaluated_once(
        raw_df, {"digest": row_digest(raw_df.schema, run.settings.rules.required)}
    )
    groups_df = hashed_df.groupBy("digest").agg(
        F.min(key_col).alias(f"first_{key_col}"),
        F.max(key_col).alias(f"last_{key_col}"),
        count("*").alias("copies"),
        F.min(received_col).alias(f"first_{received_col}"),
        F.max(received_col).alias(f"last_{received_col}"),
    )
    job = materialize_aggregate(
        run, "repeats", groups_df.filter("copies > 1"), ["digest"], state_grows=True
    )
    return replace(job, result=lambda: job.result().drop("digest"))


def monthly_prices(run: Run, raw_df: DataFrame) -> StreamJob[DataFrame]:
    """Maintain the count, mean, min and max of positive target values per category and month of sale."""
    transform = run.settings.transform
    category_col = run.settings.review.category
    year_col, month_col, _ = transform.date_parts
    parsed_df = with_columns_evaluated_once(
        raw_df,
        {"_target": to_number(transform.target), "_time": to_timestamp(transform.date)},
    )
    sales_df = clean_category_column(
        parsed_df.filter(is_finite("_target")).filter(
            "_target > 0 AND _time IS NOT NULL"
        ),
        category_col,
    )
    monthly_df = sales_df.groupBy(
        category_col, year("_time").alias(year_col), month("_time").alias(month_col)
    ).agg(
        count("*").alias("listings"),
        avg("_target").alias(f"mean_{transform.target}"),
        F.min("_target").alias(f"min_{transform.target}"),
        F.max("_target").alias(f"max_{transform.target}"),
    )
    return materialize_aggregate(
        run, "monthly_prices", monthly_df, [category_col, year_col, month_col]
    )
