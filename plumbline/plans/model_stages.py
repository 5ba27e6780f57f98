"""Training, evaluation and scoring stages for the model configured in a run's settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from plumbline.errors import DataError
from plumbline.functions.metrics import regression_metrics
from plumbline.functions.names import quoted
from plumbline.models.linear import PREDICTION_COLUMN
from plumbline.models.model import Model, fit_model, select_training_rows
from plumbline.operators.columns import require_columns
from plumbline.operators.inputs import (
    LABEL,
    ModelRows,
    categorical_input_columns,
    numeric_input_columns,
)
from plumbline.plans.data_stages import StageResult
from plumbline.plans.run import Run, record_file
from plumbline.runtime import checkpoint, run_in_parallel, create_small_dataframe
from plumbline.settings import MODEL_NAMES
from plumbline.sources.tables import StoredTable

MODELS = "models"
PREDICTIONS = "predictions"
SAMPLES = "sample_predictions"
SAMPLE_ROWS = 10
# Maximum number of encoded feature names inlined in a training record. Above this, the record references a table.
LISTED_NAMES = 100_000


def train(
    run: Run,
    table: StoredTable,
    split_record: Mapping[str, Any] | None = None,
    key: Sequence[str] = (),
) -> dict[str, Any]:
    """Fit and save the model, quarantine rows that are unusable for training, and return the training record."""
    features = run.settings.features
    settings = run.settings.model
    rows = select_training_rows(table.rows, features, settings)
    input_count = _validate_row_count(table, split_record, "train_row_count")
    model = fit_model(rows.usable(), features, settings, key)
    unusable_count = (
        input_count
        - model.regressor.train_rows
        - model.stopping.get("validation_row_count", 0)
    )
    jobs = [
        partial(model.save, run.spark, model_path(run)),
        partial(_quarantine_rows, run, run.of_model("training"), rows, unusable_count),
    ]
    _, quarantine_metadata = run_in_parallel(run.spark, jobs)
    return run.write_record(
        run.of_model("training"),
        **model.contract(),
        input_path=table.path,
        model_path=model_path(run),
        input_row_count=input_count,
        train_row_count=model.regressor.train_rows,
        **model.stopping,
        **quarantine_metadata,
        test_row_count=(split_record or {}).get("test_row_count"),
        **_encoded_feature_metadata(run, model),
        settings=asdict(settings),
    )


def model_path(run: Run) -> str:
    """Return the directory of the model configured in the run's settings."""
    return run.path(run.of_model(MODELS))


def load_model(run: Run) -> Model:
    """Load the saved model. Its own feature lists take precedence over those in the settings."""
    return Model.load(run.spark, model_path(run))


def evaluate(
    run: Run,
    model: Model,
    table: StoredTable,
    key: Sequence[str],
    split_record: Mapping[str, Any] | None = None,
) -> dict[str, Any]:
    """Evaluate a model on labelled rows, save the first predictions by key as a sample, and return the metrics.

    If there are no usable rows, raise `DataError` and leave existing metrics unchanged.
    """
    rows = model.rows_of(table.rows, labelled=True)
    input_count = _validate_row_count(table, split_record, "test_row_count")
    sample_source_df = model.predict(checkpoint(_first_rows_by_key(rows.usable(), key)))
    return _record_evaluation(
        run,
        model,
        table,
        input_count,
        model.predict(rows.usable()),
        sample_source_df,
        key,
    )


def score_and_evaluate(
    run: Run,
    model: Model,
    table: StoredTable,
    key: Sequence[str],
    split_record: Mapping[str, Any] | None = None,
) -> dict[str, Any]:
    """Combine `score` and `evaluate`, predicting each row once and computing metrics from the written predictions."""
    target = model.features.target
    input_count = _validate_row_count(table, split_record, "test_row_count")
    require_columns(table.rows, [target], "model's input")
    scored_df = _write_predictions(
        run, model, table, input_count, model.name
    ).table.rows
    labelled_df = scored_df.withColumnsRenamed(
        {f"actual_{target}": target, f"predicted_{target}": PREDICTION_COLUMN}
    )
    predictions_df = model.rows_of(labelled_df, labelled=True).usable()
    return _record_evaluation(
        run, model, table, input_count, predictions_df, predictions_df, key
    )


def metrics_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Convert the metrics records returned by `evaluate` to a DataFrame with one row per record."""
    schema = StructType.fromDDL(
        "model_name string, evaluated_row_count bigint, mae double, rmse double, r2 double"
    )
    return create_small_dataframe(
        spark, [[record[name] for name in schema.names] for record in records], schema
    )


def load_metrics(run: Run) -> DataFrame:
    """Load the current metrics of every model evaluated in this run."""
    evaluated_models = [
        name for name in MODEL_NAMES if run.has(record_file(f"metrics/{name}"))
    ]
    return metrics_to_dataframe(
        run.spark, [run.read_record(f"metrics/{name}") for name in evaluated_models]
    )


def score(
    run: Run, model: Model, table: StoredTable, batch_name: str | None = None
) -> StageResult:
    """Write every usable row with its prediction, and quarantine the rest. The target column is optional.

    Overwrites the model's previous predictions; each `batch_name` has its own separate output.
    Raises `DataError` if the table is empty, or if it has no usable rows and would overwrite existing predictions.
    """
    return _write_predictions(
        run,
        model,
        table,
        table.rows.count(),
        f"{model.name}.{batch_name}" if batch_name else model.name,
    )


def _encoded_feature_metadata(run: Run, model: Model) -> dict[str, Any]:
    """Return the encoded feature count, plus either the feature names or the path of a table listing them."""
    regressor = model.regressor
    features = model.features
    count = regressor.encoded_count(features)
    if count <= max(LISTED_NAMES, len(features.columns)):
        return {
            "encoded_feature_count": count,
            "encoded_feature_names": regressor.encoded_names(features),
        }
    names_table = run.write(
        run.of_model("encoded_features"), regressor.coefficient_table(features)
    )
    return {
        "encoded_feature_count": count,
        "encoded_feature_names_path": names_table.path,
    }


def _write_predictions(
    run: Run, model: Model, table: StoredTable, input_count: int, name: str
) -> StageResult:
    rows = model.rows_of(table.rows, labelled=False)
    output_name = f"{PREDICTIONS}/{name}"
    if not input_count or (run.has(output_name) and rows.usable().isEmpty()):
        raise DataError(f"There are no usable rows to score in {table.path}.")
    predictions_table = run.write(output_name, model.score(table.rows))
    prediction_count = predictions_table.rows.count()
    record = run.write_record(
        f"scoring/{name}",
        **model.contract(),
        input_path=table.path,
        model_path=model_path(run),
        output_path=predictions_table.path,
        input_columns=table.rows.columns,
        target_present=model.features.target in table.rows.columns,
        input_row_count=input_count,
        output_row_count=prediction_count,
        **_quarantine_rows(
            run, f"scoring/{name}", rows, input_count - prediction_count
        ),
    )
    return StageResult(predictions_table, record)


def _record_evaluation(
    run: Run,
    model: Model,
    table: StoredTable,
    input_count: int,
    predicted: DataFrame,
    sample_source_df: DataFrame,
    key: Sequence[str],
) -> dict[str, Any]:
    """Write the metrics for all `predicted` rows and a sample from `sample_source_df`, which needs only the first rows by key."""
    metrics_df = predicted.agg(*regression_metrics(LABEL, PREDICTION_COLUMN))
    sample_df = _sample_predictions(model.features, sample_source_df, key)
    (metrics,), sample_rows = run_in_parallel(
        run.spark, [metrics_df.collect, sample_df.collect]
    )
    evaluated_count = metrics.evaluated_row_count
    name = f"evaluation/{model.name}"
    if not evaluated_count:
        raise DataError(f"There are no usable rows to evaluate in {table.path}.")
    jobs = [
        partial(
            run.write,
            f"{SAMPLES}/{model.name}",
            create_small_dataframe(run.spark, sample_rows, sample_df.schema).coalesce(
                1
            ),
        ),
        partial(
            _quarantine_rows,
            run,
            name,
            model.rows_of(table.rows, labelled=True),
            input_count - evaluated_count,
        ),
    ]
    sample_table, quarantine_metadata = run_in_parallel(run.spark, jobs)
    run.write_record(
        name,
        **model.contract(),
        input_path=table.path,
        model_path=model_path(run),
        sample_path=sample_table.path,
        input_row_count=input_count,
        output_row_count=evaluated_count,
        **quarantine_metadata,
    )
    return run.write_record(
        f"metrics/{model.name}", model_name=model.name, **metrics.asDict()
    )


def _first_rows_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.orderBy(*map(quoted, key)).limit(SAMPLE_ROWS)


def _sample_predictions(
    features: Features, predicted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the actual value, prediction and model input features for the first rows by key."""
    input_columns = [
        *numeric_input_columns(features),
        *categorical_input_columns(features),
    ]
    return _first_rows_by_key(predicted, key).select(
        col(LABEL).alias(f"actual_{features.target}"),
        col(PREDICTION_COLUMN).alias(f"predicted_{features.target}"),
        *(
            col(name).alias(source_name)
            for name, source_name in zip(input_columns, features.columns)
        ),
    )


def _quarantine_rows(
    run: Run, name: str, rows: ModelRows, count: int
) -> dict[str, Any]:
    """Write the `count` unusable rows and return their stage record fields. Skip the scan if `count` is zero."""
    quarantine_table = run.write(
        f"set_aside/{name}", rows.set_aside() if count else rows.set_aside().limit(0)
    )
    return {"rejected_path": quarantine_table.path, "rejected_row_count": count}


def _validate_row_count(
    table: StoredTable, split_record: Mapping[str, Any] | None, count_field: str
) -> int:
    """Return the table's row count, raising `DataError` if the split record specifies a different one."""
    actual_count = table.rows.count()
    expected_count = (split_record or {}).get(count_field, actual_count)
    if actual_count != expected_count:
        raise DataError(
            f"{table.path} has {actual_count} rows, but the split record's {count_field} is {expected_count}."
        )
    return actual_count
