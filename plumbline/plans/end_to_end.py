"""End-to-end pipeline from source files or a raw table to an evaluated model and persisted predictions.

The pipeline stops at the first failed stage and leaves upstream outputs in place. Rerunning in the same
directory reuses the ingested files and overwrites everything derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count_if, lit

from plumbline.errors import DataError
from plumbline.operators.csv_files import RECORD_KEY
from plumbline.operators.splitting import TEST, TRAIN
from plumbline.plans import data_stages, model_stages
from plumbline.plans.run import Run, record_file
from plumbline.runtime import create_small_dataframe
from plumbline.sources import files
from plumbline.sources.landing import FetchFunction
from plumbline.sources.tables import StoredTable

RUN_STAGES = ("ingest", "validate", "quarantine", "transform", "split")
MODEL_STAGES = ("training", "evaluation", "scoring")

_AUDIT_SCHEMA = """stage string, model_name string, generated_at string, input_path string, input_row_count bigint,
    output_row_count bigint, dropped_row_count bigint, rejected_row_count bigint, unusable_row_count bigint,
    train_row_count bigint, test_row_count bigint, target_column string"""
_SUMMARY_SCHEMA = """model_name string, landed_files bigint, valid_files bigint, input_rows bigint, dropped_rows bigint,
    unusable_rows bigint, train_rows bigint, test_rows bigint, encoded_feature_count int, mae double, rmse double,
    r2 double, predicted_rows bigint"""


def run_from_files(
    run: Run, source_files: DataFrame, fetch_fn: FetchFunction | None = None
) -> DataFrame:
    """Ingest, validate, transform, split, train, evaluate and score; return one summary row."""
    split_and_train(run, prepare_files(run, source_files, fetch_fn), RECORD_KEY)
    return summary(run)


def run_from_table(
    run: Run, raw_table: StoredTable, key_columns: Sequence[str]
) -> None:
    """Run the pipeline on an already loaded raw table, starting at the transform stage."""
    split_and_train(run, prepare_rows(run, raw_table, key_columns), key_columns)


def run_from_csv(run: Run, path: str, *, line_breaks: bool = True) -> None:
    """Run the pipeline on a CSV table of any size. The table is validated as a whole, so any error fails the job."""
    _validate_and_run(
        run, data_stages.ingest_csv_table(run, path, line_breaks=line_breaks)
    )


def run_from_address(run: Run, url: str, source_name: str) -> None:
    """Download a CSV file and run the pipeline on it. Reruns read the stored copy and do not need the source."""
    _validate_and_run(run, data_stages.ingest_csv_file(run, url, source_name))


def prepare_files(
    run: Run, source_files: DataFrame, fetch_fn: FetchFunction | None = None
) -> StoredTable:
    """Ingest the source files, validate the stored copies, and return the model-ready table built from the valid ones."""
    store = data_stages.get_file_store(run)
    report, _ = data_stages.ingest(run, store, source_files, fetch_fn)
    validation_result, raw_table = data_stages.validate_files(
        run, store.landed(report.rows), listed=report.rows
    )
    if not validation_result.record["valid_file_count"]:
        raise DataError(
            f"No file passed validation; the reasons are in {validation_result.table.path}."
        )
    return prepare_rows(run, raw_table, RECORD_KEY)


def prepare_rows(
    run: Run, raw_table: StoredTable, key_columns: Sequence[str]
) -> StoredTable:
    """Transform rows for training, excluding those with NaN or infinite values so the split counts only usable rows."""
    return data_stages.transform(
        run.using(transform={"finite_only": True}), raw_table, key_columns
    ).table


def split_and_train(
    run: Run, model_ready_table: StoredTable, key_columns: Sequence[str]
) -> None:
    """Split the model-ready table into train and test sets, then train and evaluate a model."""
    train_and_test(
        run, *data_stages.split(run, model_ready_table, key_columns), key_columns
    )


def train_and_test(
    run: Run,
    train_table: StoredTable,
    test_table: StoredTable,
    key_columns: Sequence[str],
) -> None:
    """Train and save a model, then reload it for evaluation and scoring. Both tables must match the split record."""
    split_record = run.read_record("split")
    model_stages.train(run, train_table, split_record, key_columns)
    model_stages.score_and_evaluate(
        run, model_stages.load_model(run), test_table, key_columns, split_record
    )


def summary(run: Run) -> DataFrame:
    """Build a one-row summary of a completed file-based run from its stage records."""
    ingestion, validation, transform, split = map(
        run.read_record, ("ingest", "validate", "transform", "split")
    )
    training, metrics, scoring = (
        run.read_record(run.of_model(name))
        for name in ("training", "metrics", "scoring")
    )
    row = (
        training["model_name"],
        ingestion["downloaded_file_count"] + ingestion["already_available_file_count"],
        validation["valid_file_count"],
        *(transform[f"{kind}_row_count"] for kind in ("input", "dropped", "unusable")),
        split["train_row_count"],
        split["test_row_count"],
        training["encoded_feature_count"],
        *(metrics[name] for name in ("mae", "rmse", "r2")),
        scoring["output_row_count"],
    )
    return create_small_dataframe(run.spark, [row], _SUMMARY_SCHEMA)


def load_rows_with_predictions(run: Run) -> DataFrame:
    """Return a completed run's train and test rows with `split_name`, prediction (if any), row counts and metrics."""
    transform = run.read_record("transform")
    metrics = run.read_record(run.of_model("metrics"))
    target = transform["target_column"]
    predictions_name = run.of_model(model_stages.PREDICTIONS)
    train_df = run.open(data_stages.TRAIN_TABLE).rows.withColumnRenamed(
        target, f"actual_{target}"
    )
    test_df = run.open(predictions_name).rows.withColumn("split_name", lit(TEST))
    combined_df = test_df.unionByName(
        train_df.withColumn("split_name", lit(TRAIN)), allowMissingColumns=True
    )
    counts = {
        f"{kind}_rows": transform[f"{kind}_row_count"]
        for kind in ("input", "dropped", "unusable")
    }
    return combined_df.drop(*transform["key_columns"]).withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
        | {name: lit(metrics[name]).cast("double") for name in ("mae", "rmse", "r2")}
    )


def audit_trail(run: Run) -> DataFrame:
    """Return the records of all completed stages as one DataFrame, with `stage_no` giving the pipeline order."""
    record_patterns = [*RUN_STAGES, *(f"{stage}/*" for stage in MODEL_STAGES)]
    paths = [
        path
        for pattern in record_patterns
        for path in files.find(run.spark, run.folder, record_file(pattern))
    ]
    records_df = run.spark.read.schema(_AUDIT_SCHEMA).json(paths, multiLine=True)
    stage_no = array_position(lit([*RUN_STAGES, *MODEL_STAGES]), col("stage")).cast(
        "int"
    )
    return records_df.select(stage_no.alias("stage_no"), "*")


def rows_per_file(run: Run) -> DataFrame:
    """Count the persisted train, test and prediction rows per source file. Files with no such rows are omitted."""
    tables = {
        "train_rows": data_stages.TRAIN_TABLE,
        "test_rows": data_stages.TEST_TABLE,
        "predicted_rows": run.of_model(model_stages.PREDICTIONS),
    }
    run.require(*tables.values())
    reader = run.spark.read.schema("file_name string")
    train_df, test_df, predictions_df = (
        reader.parquet(run.path(name)).withColumn("found_in", lit(label))
        for label, name in tables.items()
    )
    count_exprs = [count_if(col("found_in") == label).alias(label) for label in tables]
    return (
        train_df.union(test_df)
        .union(predictions_df)
        .groupBy("file_name")
        .agg(*count_exprs)
    )


def _validate_and_run(run: Run, raw_table: StoredTable) -> None:
    data_stages.validate_table(run, raw_table, data_stages.CONTENT_KEY)
    run_from_table(run, raw_table, [data_stages.CONTENT_KEY])
