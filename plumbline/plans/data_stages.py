"""Pipeline stages that turn source files into persisted train and test tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import explode

from plumbline.errors import DataError
from plumbline.functions.names import quoted
from plumbline.operators.checks import get_required_columns
from plumbline.operators.columns import require_columns
from plumbline.operators.csv_blocks import parts_to_blocks, parse_csv_blocks
from plumbline.operators.csv_files import (
    RECORD_KEY,
    parse_records_with_shape,
    skipped_files,
)
from plumbline.operators.duplicates import table_fingerprint
from plumbline.operators.file_quality import parse_records_for_validation, file_verdicts
from plumbline.operators.lookup import join_lookup, join_sparse_lookup
from plumbline.operators.prepare import (
    find_rows_to_quarantine,
    classify_rows,
    kept_rows,
    outcome_counts,
)
from plumbline.operators.quality import (
    enforce_validation_report,
    find_invalid_rows,
    validation_report,
)
from plumbline.operators.splitting import (
    TEST,
    TRAIN,
    split_by_key,
    with_content_key_in_place,
)
from plumbline.operators.type_inference import column_types, with_types
from plumbline.plans.run import Run
from plumbline.runtime import run_in_parallel, scratch_space
from plumbline.settings import TransformSettings
from plumbline.sources.csv_tables import read_csv, read_numbered_csv, with_empty_as_null
from plumbline.sources.fetching import download
from plumbline.sources.files import write_json
from plumbline.sources.landing import (
    ALREADY_AVAILABLE,
    DOWNLOADED,
    FAILED,
    FetchFunction,
    FileStore,
)
from plumbline.sources.offers import source_files_from_urls
from plumbline.sources.tables import StoredTable, create_overwrite_writer

log = logging.getLogger(__name__)

# Output paths, relative to the run directory.
FILE_STORE_DIR = "store"
INGEST_REPORT = "reports/ingest"
TABLE_MANIFEST = "manifest.json"
RAW_TABLE = "raw"
MODEL_READY_TABLE = "model_ready"
REJECTED_ROWS = "set_aside/transform"
SPLIT_TABLE = "split"
TRAIN_TABLE = f"{SPLIT_TABLE}/split_name={TRAIN}"
TEST_TABLE = f"{SPLIT_TABLE}/split_name={TEST}"

CONTENT_KEY = "row_key"

TableWriter = Callable[[DataFrame], object]


class StageResult(NamedTuple):
    """The main output table of a stage and its metadata record."""

    table: StoredTable
    record: dict[str, Any]


def get_file_store(run: Run, inherited: DataFrame | None = None) -> FileStore:
    """Return the file store that serves as the run's landing zone."""
    return FileStore(run.spark, run.path(FILE_STORE_DIR), inherited)


def ingest(
    run: Run,
    store: FileStore,
    source_files: DataFrame,
    fetch_fn: FetchFunction | None = None,
) -> StageResult:
    """Ingest the source files that are not yet in the store, and report each file's status and hash."""
    report = run.write(INGEST_REPORT, store.ingest(source_files, fetch_fn))
    counts = dict(report.rows.groupBy("status").count().collect())
    status_counts = {
        f"{status}_file_count": counts.get(status, 0)
        for status in (DOWNLOADED, ALREADY_AVAILABLE, FAILED)
    }
    return StageResult(
        report,
        run.write_record(
            "ingest",
            store_path=run.path(FILE_STORE_DIR),
            report_path=report.path,
            **status_counts,
        ),
    )


def load_records(run: Run, files_df: DataFrame) -> StoredTable:
    """Load the files that have all required columns into the raw table, and report the skipped files."""
    required_columns = get_required_columns(run.settings.rules)
    jobs = [
        lambda: run.write(
            RAW_TABLE, parse_records_with_shape(files_df, required_columns)
        ),
        lambda: run.write(
            "reports/skipped_files", skipped_files(files_df, required_columns)
        ),
    ]
    return run_in_parallel(run.spark, jobs)[0]


def load_numbered_csv(run: Run, path: str) -> StoredTable:
    """Load a CSV table of any size into the raw table, adding each record's `file_name` and `line_no`."""
    with scratch_space(run.spark):
        csv_df = read_numbered_csv(run.spark, path).rows
        require_columns(csv_df, get_required_columns(run.settings.rules), "CSV table")
        return run.write(RAW_TABLE, csv_df)


def load_csv_table(run: Run, path: str, *, line_breaks: bool = True) -> StoredTable:
    """Load a CSV table into the raw table, adding a `CONTENT_KEY` that is independent of row order and source file."""
    with scratch_space(run.spark):
        return _write_raw_with_content_key(
            run, read_csv(run.spark, path, line_breaks=line_breaks).rows
        )


def ingest_csv_file(run: Run, url: str, source_name: str) -> StoredTable:
    """Download a CSV file of any size unless it is already stored, then load the stored copy like `load_csv_table`."""
    store = get_file_store(run)
    report_df = ingest(
        run, store, source_files_from_urls(run.spark, [url], source_name), download
    ).table.rows
    if failure_reason := report_df.first().reason:
        raise DataError(f"The file at {url} could not be landed: {failure_reason}.")
    return _write_raw_with_content_key(
        run,
        with_empty_as_null(parse_csv_blocks(parts_to_blocks(store.parts(report_df)))),
    )


def ingest_csv_table(run: Run, path: str, *, line_breaks: bool = True) -> StoredTable:
    """Run `load_csv_table` and write a manifest that identifies the table by an order-independent fingerprint."""
    raw_table = load_csv_table(run, path, line_breaks=line_breaks)
    columns = raw_table.rows.drop(CONTENT_KEY).columns
    row_count, fingerprint = table_fingerprint(raw_table.rows, columns)
    metadata = {
        "input_path": path,
        "output_path": raw_table.path,
        "columns": columns,
        "fingerprint": fingerprint,
    }
    record = run.write_record(
        "ingest", **metadata, input_row_count=row_count, output_row_count=row_count
    )
    write_json(
        run.spark,
        run.path(TABLE_MANIFEST),
        metadata | {"row_count": row_count, "loaded_at": record["generated_at"]},
    )
    return raw_table


def write_typed_records(
    run: Run, raw_table: StoredTable, columns: Sequence[str]
) -> StageResult:
    """Cast each of `columns` to a type that fits all its values, write the result, and record the inferred types."""
    inferred_types = column_types(raw_table.rows, columns)
    typed_table = run.write("typed", with_types(raw_table.rows, inferred_types))
    return StageResult(
        typed_table,
        run.write_record(
            "typing",
            input_path=raw_table.path,
            output_path=typed_table.path,
            types=inferred_types,
        ),
    )


def validate_files(
    run: Run, files_df: DataFrame, listed: DataFrame | None = None
) -> tuple[StageResult, StoredTable]:
    """Validate each file. Return the per-file results and a raw table containing only records from valid files.

    Each file is parsed once, in the task that reads it. If `listed` is given, only the files it names are validated and loaded.
    """
    rules = run.settings.rules
    parsed_df = run.write("parsed", parse_records_for_validation(files_df, rules)).rows
    report = run.write(
        "reports/file_verdicts", file_verdicts(files_df, parsed_df, rules, listed)
    )
    failed_files_df = report.rows.filter("failed_rule IS NOT NULL").drop(
        "row_count", "column_count", "warnings"
    )

    def write_raw_table() -> StoredTable:
        valid_files_df = report.rows.filter("failed_rule IS NULL").select("file_name")
        records_df = parsed_df.select(
            *RECORD_KEY, *map(quoted, get_required_columns(rules))
        )
        return run.write(
            RAW_TABLE,
            join_lookup(records_df, valid_files_df, ["file_name"], how="semi"),
        )

    totals_df = report.rows.selectExpr(
        "count(row_count) AS valid_file_count",
        "count(failed_rule) AS failed_file_count",
        "coalesce(sum(row_count), 0) AS output_row_count",
    )
    warning_counts_df = (
        report.rows.select(explode("warnings")).groupBy("key").sum("value")
    )
    jobs = [
        write_raw_table,
        totals_df.collect,
        warning_counts_df.collect,
        lambda: run.write("set_aside/files", failed_files_df),
    ]
    raw_table, (counts,), warning_counts, _ = run_in_parallel(run.spark, jobs)
    for check_name, record_count in sorted(warning_counts):
        log.warning(
            "%s: %d record(s) in the files that passed", check_name, record_count
        )
    record = run.write_record(
        "validate",
        report_path=report.path,
        output_path=raw_table.path,
        warnings=dict(warning_counts),
        **counts.asDict(),
    )
    return StageResult(report, record), raw_table


def validate_rows(
    run: Run, raw_table: StoredTable, key_column: str, compared: Sequence[str] = ()
) -> StoredTable:
    """Run all checks on a raw table and write the report. Use `quality.enforce_validation_report` to fail on errors.

    Duplicates are detected on the `compared` columns, which default to the required columns.
    """
    rules = run.settings.rules
    return run.write(
        "reports/validation",
        validation_report(
            raw_table.rows, rules, key_column, compared or rules.required
        ),
    )


def validate_table(run: Run, raw_table: StoredTable, key_column: str) -> None:
    """Validate a raw table as a whole, raising the first error and logging and recording any warnings."""
    report = validate_rows(
        run, raw_table, key_column, compared=raw_table.rows.drop(key_column).columns
    )
    warnings = enforce_validation_report(report.rows)
    row_count = raw_table.rows.count()
    for warning in warnings:
        log.warning(warning)
    counts = {"input_row_count": row_count, "output_row_count": row_count}
    run.write_record(
        "validate",
        input_path=raw_table.path,
        report_path=report.path,
        warnings=warnings,
        **counts,
    )


def quarantine(
    run: Run, raw_table: StoredTable, key_column: str
) -> tuple[StoredTable, StoredTable]:
    """Split a raw table into valid rows, left unchanged, and quarantined rows with their failure reason."""
    rules = run.settings.rules
    columns = [quoted(name) for name in raw_table.rows.columns]
    flagged_df = join_sparse_lookup(
        raw_table.rows,
        find_invalid_rows(raw_table.rows, rules, key_column, rules.required),
        [key_column],
    )
    jobs = [
        lambda: run.write(
            "validated", flagged_df.filter("failed_rule IS NULL").select(columns)
        ),
        lambda: run.write(
            "set_aside/validation", flagged_df.filter("failed_rule IS NOT NULL")
        ),
    ]
    valid_table, quarantine_table = run_in_parallel(run.spark, jobs)
    input_count, valid_count, quarantined_count = run_in_parallel(
        run.spark,
        [table.rows.count for table in (raw_table, valid_table, quarantine_table)],
    )
    if valid_count + quarantined_count != input_count:
        raise DataError(
            f"{valid_count} validated and {quarantined_count} quarantined rows do not add up to the {input_count} given."
        )
    run.write_record(
        "quarantine",
        input_path=raw_table.path,
        output_path=valid_table.path,
        input_row_count=input_count,
        output_row_count=valid_count,
        rejected_row_count=quarantined_count,
    )
    return valid_table, quarantine_table


def transform(
    run: Run, raw_table: StoredTable, key_columns: Sequence[str]
) -> StageResult:
    """Write the model-ready table and quarantine rejected rows. If no rows are kept, fail without overwriting existing output."""
    settings = run.settings.transform
    empty_output_error = DataError(
        f"The transform kept none of the rows in {raw_table.path}."
    )
    if (
        run.has(MODEL_READY_TABLE)
        and kept_rows(classify_rows(raw_table.rows, settings, key_columns)).isEmpty()
    ):
        raise empty_output_error
    counts = transform_and_write(
        raw_table.rows,
        settings,
        key_columns,
        partial(run.write, MODEL_READY_TABLE),
        partial(run.write, REJECTED_ROWS),
    )
    if not counts["kept_rows"]:
        raise empty_output_error
    model_ready_table = run.open(MODEL_READY_TABLE)
    record = run.write_record(
        "transform",
        input_path=raw_table.path,
        output_path=model_ready_table.path,
        rejected_path=run.path(REJECTED_ROWS),
        input_row_count=counts["input_rows"],
        output_row_count=counts["kept_rows"],
        dropped_row_count=counts["dropped_rows"],
        rejected_row_count=counts["rejected_rows"],
        unusable_row_count=counts["unusable_rows"],
        key_columns=list(key_columns),
        target_column=settings.target,
        feature_columns=[
            name for name in settings.output_columns if name != settings.target
        ],
        drop_columns=list(settings.drop),
        derived_columns=settings.derived_columns,
    )
    return StageResult(model_ready_table, record)


def transform_and_write(
    raw_df: DataFrame,
    settings: TransformSettings,
    key_columns: Sequence[str],
    write_kept: TableWriter,
    write_rejected: TableWriter,
) -> dict[str, Any]:
    """Pass the kept and rejected rows to their writers, and return the outcome counts observed during the write."""
    observation = Observation()
    jobs = [
        lambda: write_kept(
            kept_rows(
                classify_rows(raw_df, settings, key_columns).observe(
                    observation, *outcome_counts()
                )
            )
        ),
        lambda: write_rejected(find_rows_to_quarantine(raw_df, settings, key_columns)),
    ]
    run_in_parallel(raw_df.sparkSession, jobs)
    return observation.get


def split(
    run: Run, table: StoredTable, key_columns: Sequence[str]
) -> tuple[StoredTable, StoredTable]:
    """Write the train and test tables in one pass, plus the split record that downstream stages validate against."""
    settings = run.settings.split
    target = run.settings.features.target
    require_columns(table.rows, [target], "table to split")
    splits = split_by_key(table.rows, key_columns, settings.test_share, settings.seed)
    if not (splits.train_rows and splits.test_rows):
        raise DataError(
            f"A side of the split would be empty: {splits.train_rows} train, {splits.test_rows} test rows."
        )
    create_overwrite_writer(splits.rows, run.path(SPLIT_TABLE)).partitionBy(
        "split_name"
    ).parquet(run.path(SPLIT_TABLE))
    reader = run.spark.read.schema(table.rows.schema)
    train_table, test_table = (
        StoredTable(path, reader.parquet(path))
        for path in map(run.path, (TRAIN_TABLE, TEST_TABLE))
    )
    run.write_record(
        "split",
        input_path=table.path,
        train_path=train_table.path,
        test_path=test_table.path,
        input_row_count=splits.train_rows + splits.test_rows,
        train_row_count=splits.train_rows,
        test_row_count=splits.test_rows,
        target_column=target,
        columns=table.rows.columns,
        test_share=settings.test_share,
        seed=settings.seed,
    )
    return train_table, test_table


def _write_raw_with_content_key(run: Run, csv_df: DataFrame) -> StoredTable:
    require_columns(csv_df, get_required_columns(run.settings.rules), "CSV table")
    return run.write(RAW_TABLE, with_content_key_in_place(csv_df, CONTENT_KEY))
