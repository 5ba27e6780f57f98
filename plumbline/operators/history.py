"""Reports over the JSON records written by past runs.

A record table has `record_id`, `run_id`, `record_kind`, `model_name`, `written_at` and the JSON `body`.
A later write supersedes an earlier record, and delivery is at-least-once. Bodies are parsed only after
the latest record has been selected, and a malformed body or a field of the wrong type is read as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from plumbline.functions.json_text import (
    INTEGER,
    DOUBLE_TYPE,
    STRING_TYPE,
    STRING_ARRAY_TYPE,
)
from plumbline.operators.columns import with_columns_evaluated_once, with_json_fields
from plumbline.operators.ordering import latest_per_key

RUN_KEY = ["run_id"]
MODEL_KEY = ["run_id", "model_name"]
RECENCY_ORDER = ["written_at", "record_id"]
RUN_KINDS = ("transform", "split")

METRIC_FIELDS = {
    "evaluated_row_count": INTEGER,
    "mae": DOUBLE_TYPE,
    "rmse": DOUBLE_TYPE,
    "r2": DOUBLE_TYPE,
}
MODEL_CONTRACT_FIELDS = {
    "model_name": STRING_TYPE,
    "model_path": STRING_TYPE,
    "target_column": STRING_TYPE,
    "numeric_feature_columns": STRING_ARRAY_TYPE,
    "categorical_feature_columns": STRING_ARRAY_TYPE,
}


def get_latest_records(
    records: DataFrame, kind: str, fields: Mapping[str, str]
) -> DataFrame:
    """Return the latest record per run, or per run and model, as a struct named `kind` with `readable` and `fields`."""
    key = RUN_KEY if kind in RUN_KINDS else MODEL_KEY
    versions = (
        records.filter(col("record_kind") == kind)
        .dropna(subset=key)
        .select(*key, *RECENCY_ORDER, "body")
    )
    latest = latest_per_key(versions, key, struct(*RECENCY_ORDER)).select(
        struct(*key).alias("key"), "body"
    )
    return with_json_fields(latest, "body", fields).select(
        "key.*", struct("readable", *fields).alias(kind)
    )


def metrics_records(records: DataFrame, *keep: Column) -> DataFrame:
    """Parse and deduplicate all metrics records, including superseded versions."""
    versions = records.filter(col("record_kind") == "metrics").select(
        "record_id", *MODEL_KEY, "written_at", "body", *keep
    )
    return with_json_fields(versions, "body", METRIC_FIELDS).distinct()


def artifact_status(records: DataFrame, available_columns: Sequence[str]) -> DataFrame:
    """Check whether each known model can be loaded and applied to a table with `available_columns`.

    `status` is 'not_found', 'unreadable', 'missing_keys', 'missing_columns' or 'ok'; `detail` lists what is missing.
    """
    artifact = col("artifact")
    missing_keys = [
        when(artifact[name].isNull(), name) for name in sorted(MODEL_CONTRACT_FIELDS)
    ]
    required_columns = concat(
        artifact["numeric_feature_columns"], artifact["categorical_feature_columns"]
    )
    missing_exprs = {
        "keys": array_compact(array(*missing_keys)),
        "columns": sort_array(
            array_except(required_columns, lit(list(available_columns)))
        ),
    }
    artifacts = with_columns_evaluated_once(
        get_latest_records(records, "artifact", MODEL_CONTRACT_FIELDS), missing_exprs
    )
    models = (
        records.select(MODEL_KEY).dropna().distinct().join(artifacts, MODEL_KEY, "left")
    )
    status = (
        when(artifact.isNull(), "not_found")
        .when(~artifact["readable"], "unreadable")
        .when(size("keys") > 0, "missing_keys")
        .when(size("columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    missing = when(status == "missing_keys", col("keys")).when(
        status == "missing_columns", col("columns")
    )
    return models.select(
        *MODEL_KEY, status.alias("status"), array_join(missing, ", ").alias("detail")
    )


def split_reconciliation(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Reconcile each model's train and test row counts with its run's split. Null counts are not mismatches."""
    test_counts = predictions.groupBy(MODEL_KEY).agg(
        count_distinct("prediction_id").alias("test_rows")
    )
    training_records = get_latest_records(
        records, "training", {"input_row_count": INTEGER}
    )
    split_records = get_latest_records(
        records, "split", {"train_row_count": INTEGER, "test_row_count": INTEGER}
    )
    status = (
        when(isnull("split"), "no_split_record")
        .when(~col("split.readable"), "invalid_split_record")
        .when(
            col("training.input_row_count") != col("split.train_row_count"),
            "train_mismatch",
        )
        .when(col("test_rows") != col("split.test_row_count"), "test_mismatch")
        .otherwise("ok")
    )
    joined = test_counts.join(training_records, MODEL_KEY, "left").join(
        split_records, RUN_KEY, "left"
    )
    return joined.select(
        *MODEL_KEY,
        col("training.input_row_count").alias("train_rows"),
        col("split.train_row_count").alias("expected_train_rows"),
        "test_rows",
        col("split.test_row_count").alias("expected_test_rows"),
        status.alias("status"),
    )


def health(records: DataFrame) -> DataFrame:
    """Return row counts, feature count and holdout metrics for each model with a training or metrics record."""
    count_fields = dict.fromkeys(
        ["train_row_count", "test_row_count", "encoded_feature_count"], INTEGER
    )
    training_records = get_latest_records(records, "training", count_fields)
    metrics = get_latest_records(records, "metrics", METRIC_FIELDS)
    return training_records.join(metrics, MODEL_KEY, "full").select(
        *MODEL_KEY,
        *(f"training.{name}" for name in count_fields),
        "metrics.mae",
        "metrics.rmse",
        "metrics.r2",
    )


def readiness(records: DataFrame) -> DataFrame:
    """Return each saved model's model-ready row count, target, feature counts, and derived and dropped columns."""
    fields = {
        "output_row_count": INTEGER,
        "derived_columns": STRING_ARRAY_TYPE,
        "drop_columns": STRING_ARRAY_TYPE,
    }
    artifacts = get_latest_records(records, "artifact", MODEL_CONTRACT_FIELDS)
    return artifacts.join(
        get_latest_records(records, "transform", fields), RUN_KEY, "left"
    ).select(
        *MODEL_KEY,
        col("transform.output_row_count").alias("model_ready_rows"),
        "artifact.target_column",
        array_size("artifact.numeric_feature_columns").alias("numeric_feature_count"),
        array_size("artifact.categorical_feature_columns").alias(
            "categorical_feature_count"
        ),
        array_join("transform.derived_columns", ", ").alias("derived_columns"),
        array_join("transform.drop_columns", ", ").alias("drop_columns"),
    )


def winners_per_run(records: DataFrame) -> DataFrame:
    """Return each run's best model by each metric, among models whose latest metrics record is readable."""
    candidates = get_latest_records(records, "metrics", METRIC_FIELDS).filter(
        "metrics.readable"
    )
    return (
        candidates.select(*MODEL_KEY, "metrics.*")
        .groupBy(RUN_KEY)
        .agg(count("*").alias("model_count"), *winners())
    )


def winners() -> list[Column]:
    """Build the `best_by_<metric>` and `best_<metric>` aggregates, ignoring nulls and breaking ties by model name."""
    aggregates = []
    for metric, sign in (("mae", 1), ("rmse", 1), ("r2", -1)):
        best = F.min(
            when(isnotnull(metric), struct(sign * col(metric), "model_name", metric))
        )
        aggregates += [
            best["model_name"].alias(f"best_by_{metric}"),
            best[metric].alias(f"best_{metric}"),
        ]
    return aggregates
