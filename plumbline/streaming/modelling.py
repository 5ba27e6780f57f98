"""Streaming jobs for model scoring, monitoring and refitting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trunc
from pyspark.sql.types import StructType

from plumbline.errors import TooFewRowsError
from plumbline.functions.metrics import regression_metrics
from plumbline.functions.numbers import is_finite
from plumbline.models.designs import build_designs
from plumbline.models.linear import PREDICTION_COLUMN, LinearRegressor
from plumbline.models.model import Model
from plumbline.models.reduced_rows import merge, reduce_rows, reduced_schema
from plumbline.operators.inputs import complete_inputs
from plumbline.operators.ordering import latest_per_key
from plumbline.plans.model_stages import load_model, model_path
from plumbline.plans.run import Run
from plumbline.runtime import run_in_parallel
from plumbline.settings import LINEAR
from plumbline.sources.loads import LOAD_NO, AppendTable, UpsertTable
from plumbline.streaming.job import StreamJob, materialize_aggregate

log = logging.getLogger(__name__)


def build_latest_predictions_job(
    run: Run, requests_df: DataFrame, entity_key: str, newest_by: Sequence[str]
) -> StreamJob[DataFrame]:
    """Score requests with the run's saved model and upsert the prediction for each entity's latest valid request."""
    job_dir = run.path("streams/scoring")
    model = load_model(run)

    def score_and_split(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        inputs = replace(
            model.rows_of(batch_df, labelled=False), also_needed=[entity_key]
        )
        prediction = col(PREDICTION_COLUMN).alias(f"predicted_{model.features.target}")
        return (
            model.predict(inputs.usable()).select(entity_key, *newest_by, prediction),
            inputs.set_aside(),
        )

    scored_schema, quarantine_schema = (
        df.schema for df in score_and_split(requests_df)
    )
    predictions_table = UpsertTable(
        run.spark, f"{job_dir}/table", scored_schema, [entity_key], newest_by
    )
    quarantine_table = AppendTable(run.spark, f"{job_dir}/set_aside", quarantine_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df, invalid_df = score_and_split(batch_df)
        latest_df = latest_per_key(scored_df, [entity_key], struct(*newest_by))
        jobs = [
            lambda: predictions_table.upsert(latest_df, batch_id),
            lambda: quarantine_table.write(invalid_df, batch_id),
        ]
        run_in_parallel(batch_df.sparkSession, jobs)

    return StreamJob(job_dir, requests_df, write_batch, predictions_table.read)


def monthly_metrics(run: Run, predictions_df: DataFrame) -> StreamJob[DataFrame]:
    """Maintain regression metrics per model and month of `scored_at`, deduplicating on `prediction_id`."""
    actual_col, predicted_col = (
        f"{prefix}_{run.settings.features.target}" for prefix in ("actual", "predicted")
    )
    month = trunc(col("scored_at").cast("date"), "month").alias("month_start")
    valid_df = predictions_df.filter(is_finite(actual_col) & is_finite(predicted_col))
    deduped_df = valid_df.select(
        "prediction_id", "model_name", month, actual_col, predicted_col
    ).dropDuplicates(["prediction_id"])
    key_columns = ["model_name", "month_start"]
    metrics_df = deduped_df.groupBy(key_columns).agg(
        *regression_metrics(actual_col, predicted_col)
    )
    return materialize_aggregate(
        run, "monthly_metrics", metrics_df, key_columns, state_grows=True
    )


def build_linear_refit_job(run: Run, labelled_df: DataFrame) -> StreamJob[Model]:
    """Incrementally refit the saved linear model to match a full fit on all complete rows received so far.

    New categorical levels are included. Each micro-batch is reduced and merged with the reduced state of the
    previous batches, so no input row is read twice.
    """
    run = run.using(model={"name": LINEAR})
    spark = run.spark
    job_dir = run.path("streams/refit")
    features = run.settings.features
    state_table = AppendTable(
        spark, f"{job_dir}/reduced", StructType.fromDDL(reduced_schema(features))
    )

    def refit_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = state_table.read(
            [load_no for load_no in state_table.loads() if load_no < batch_id][-1:]
        ).drop(LOAD_NO)
        state_table.write(
            merge(reduce_rows(batch_df, features).union(previous_df), features),
            batch_id,
        )
        try:
            (design,) = build_designs(
                state_table.read([batch_id]), features, scale_levels=True
            )
        except TooFewRowsError:
            log.info("Batch %d: still too few rows for a model.", batch_id)
            return
        Model(LINEAR, features, LinearRegressor.solve(design)).save(
            spark, model_path(run)
        )

    return StreamJob(
        job_dir,
        complete_inputs(labelled_df, features),
        refit_on_batch,
        lambda: load_model(run),
    )
