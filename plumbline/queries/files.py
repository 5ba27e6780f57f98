"""Jobs that process source CSV files, from ingestion to the end-to-end prediction pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, when

from plumbline.functions.cells import to_timestamp
from plumbline.housing import RAW_COLUMNS, RAW_NUMERIC_COLUMNS, RUN_SETTINGS
from plumbline.operators.csv_files import skipped_files
from plumbline.operators.type_inference import file_column_types
from plumbline.plans import data_stages, end_to_end
from plumbline.plans.run import Run
from plumbline.sources.csv_tables import write_csv
from plumbline.sources.loads import LOAD_NO
from plumbline.sources.tables import open_table, read_table


def ingest_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest source files that have no usable stored copy, and return each file's status, size and SHA-256."""
    run = Run.fresh(spark, RUN_SETTINGS)
    store = data_stages.get_file_store(
        run, inherited=read_table(spark, folder, "stored_files")
    )
    report, _ = data_stages.ingest(
        run, store, read_table(spark, folder, "source_files")
    )
    return report.rows.drop("reason", LOAD_NO)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest source files and return the manifest: each available file's source, paths, size and SHA-256."""
    store = data_stages.get_file_store(
        Run.fresh(spark, RUN_SETTINGS),
        inherited=read_table(spark, folder, "stored_files"),
    )
    store.ingest(read_table(spark, folder, "source_files"))
    return store.manifest().drop("downloaded_at")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each required column missing from a file's header."""
    skipped_df = skipped_files(
        read_table(spark, folder, "source_files"), RUN_SETTINGS.rules.required
    )
    return skipped_df.select(
        "file_name", explode("missing_columns").alias("missing_column")
    )


def load_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files that have the required columns into one table of strings, using each file's own header."""
    return data_stages.load_records(
        Run.fresh(spark, RUN_SETTINGS), read_table(spark, folder, "source_files")
    ).rows


def validate_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file and report its first failed rule, or its row, column and warning counts if it passes."""
    validation, _ = data_stages.validate_files(
        Run.fresh(spark, RUN_SETTINGS), read_table(spark, folder, "source_files")
    )
    warning_checks = {
        "non_positive_prices": "warn_non_positive:price",
        "other_countries": "warn_constant:country",
    }
    warning_counts = {
        name: when(isnull("failed_rule"), coalesce(col("warnings")[check], lit(0)))
        for name, check in warning_checks.items()
    }
    return validation.table.rows.withColumns(warning_counts).drop("warnings")


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all of its records to detect schema drift."""
    return file_column_types(read_table(spark, folder, "source_files"))


def load_typed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files that pass validation into one table, with column types inferred from all records."""
    run = Run.fresh(spark, RUN_SETTINGS)
    _, raw_records = data_stages.validate_files(
        run, read_table(spark, folder, "source_files")
    )
    typed_table, metadata = data_stages.write_typed_records(
        run, raw_records, RAW_COLUMNS
    )
    numeric_casts = {name: col(name).cast("double") for name in RAW_NUMERIC_COLUMNS}
    inferred_types = lit(", ".join(metadata["types"].values()))
    return typed_table.rows.withColumns(
        {
            "date": to_timestamp("date"),
            **numeric_casts,
            "inferred_types": inferred_types,
        }
    )


def export_model_ready_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the model-ready sales to CSV in plain decimal notation, and return the values read back as strings."""
    path = Run.fresh(spark, RUN_SETTINGS).path("exports/model_ready")
    exported = write_csv(
        open_table(spark, folder, "sold_homes").spread("home_id").rows, path
    )
    return exported.rows.withColumn("home_id", col("home_id").cast("bigint"))


def files_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from source files to stored predictions, and return a one-row summary."""
    return end_to_end.run_from_files(
        Run.fresh(spark, RUN_SETTINGS), read_table(spark, folder, "source_files")
    )


def rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun an interrupted pipeline and return each file's ingest statuses and output row counts.

    The first run processes files published before 2022 and stops after the transform. The second processes all files.
    """
    source_files_df = read_table(spark, folder, "source_files")
    first_run = Run.fresh(spark, RUN_SETTINGS)
    end_to_end.prepare_files(
        first_run,
        source_files_df.filter("published_at < TIMESTAMP_NTZ '2022-01-01 00:00:00'"),
    )
    status_df = first_run.open(data_stages.INGEST_REPORT).rows.select(
        "file_name", col("status").alias("first_status")
    )
    first_status_df = first_run.write("reports/first_ingest", status_df).rows

    second_run = Run(spark, first_run.folder, RUN_SETTINGS)
    end_to_end.run_from_files(second_run, source_files_df)
    row_counts_df = end_to_end.rows_per_file(second_run)
    count_columns = row_counts_df.columns[1:]
    return (
        second_run.open(data_stages.INGEST_REPORT)
        .rows.join(first_status_df, "file_name", "left")
        .join(row_counts_df, "file_name", "left")
        .select(
            "file_name",
            "first_status",
            col("status").alias("second_status"),
            "sha256",
            *count_columns
        )
        .fillna(0, count_columns)
    )
