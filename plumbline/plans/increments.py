"""Incrementally loaded tables: model-ready rows per delivery, and the latest model metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from plumbline.operators import history
from plumbline.operators.lookup import join_lookup
from plumbline.operators.prepare import (
    classify_rows,
    kept_rows,
    outcome_counts,
    select_quarantined_rows,
)
from plumbline.plans.run import Run
from plumbline.runtime import cached, checkpoint, run_in_parallel
from plumbline.sources.loads import LOAD_NO, AppendTable, UpsertTable


class DeliveryTables:
    """Model-ready rows loaded incrementally by `delivery_id`, plus a ledger of processed deliveries.

    Each run is one load. The ledger is written last and acts as a commit log: rows are visible only once their
    load is in it. An interrupted load is rewritten under the same load number, so retries create no duplicates.
    Each delivery is processed only once, so it must be complete when it is loaded.
    """

    def __init__(self, run: Run, raw_df: DataFrame, key: Sequence[str]) -> None:
        self._run = run
        self._raw = raw_df
        self._keep = [*key, "delivery_id"]
        table_names = ("model_ready", "set_aside", "ledger")
        self._ready, self._rejected, self._ledger = (
            AppendTable(run.spark, run.path(f"deliveries/{name}"), df.schema)
            for name, df in zip(table_names, self._outputs(self._judge(raw_df)))
        )

    def append_new(self, received_before: datetime | None = None) -> None:
        """Transform and append unprocessed deliveries whose latest `received_at` is before `received_before`, if given."""
        received_at = col("received_at")
        deliveries_df = self._raw.groupBy("delivery_id").agg(
            F.min(received_at).alias("start"), F.max(received_at).alias("end")
        )
        if received_before is not None:
            deliveries_df = deliveries_df.filter(
                col("end") < received_before.isoformat(" ")
            )
        pending_df = checkpoint(
            deliveries_df.join(self._ledger.read(), "delivery_id", "anti")
        )
        # The time range filter is pushed down to the scan, which skips data processed by earlier runs.
        time_range = pending_df.agg(
            F.min("start").cast("string"), F.max("end").cast("string")
        ).first()
        recent_df = self._raw.filter(received_at.between(*time_range))
        new_rows_df = join_lookup(
            recent_df,
            pending_df.select("delivery_id"),
            ["delivery_id"],
            self._keep,
            how="semi",
        )

        load_no = self._ledger.next_load()
        with cached(self._judge(new_rows_df)) as classified_df:
            kept_df, rejected_df, counts_df = self._outputs(classified_df)
            self._ready.write(kept_df, load_no)
            self._rejected.write(rejected_df, load_no)
            self._ledger.write(counts_df, load_no)

    def ledger(self) -> DataFrame:
        """Return each processed delivery with its row counts by outcome and the `run_no` that processed it."""
        return (
            self._ledger.read()
            .withColumn("run_no", col(LOAD_NO).cast("int"))
            .drop(LOAD_NO)
        )

    def model_ready(self) -> DataFrame:
        """Return the model-ready rows of all processed deliveries."""
        return self._ready.read(self._ledger.loads()).drop(LOAD_NO)

    def rejected(self) -> DataFrame:
        """Return the rejected rows of all processed deliveries, each with its rejection reason."""
        return self._rejected.read(self._ledger.loads()).drop(LOAD_NO)

    def _judge(self, df: DataFrame) -> DataFrame:
        return classify_rows(df, self._run.settings.transform, self._keep)

    def _outputs(
        self, classified_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        counts_df = classified_df.groupBy("delivery_id").agg(*outcome_counts())
        return (
            kept_rows(classified_df).drop("delivery_id"),
            select_quarantined_rows(classified_df, self._keep),
            counts_df,
        )


class LatestMetrics:
    """Tracks the latest parseable metrics for each run and model, regardless of load order."""

    _SCHEMA = """run_id bigint, model_name string, record_id bigint, written_at timestamp_ntz,
        evaluated_row_count bigint, mae double, rmse double, r2 double"""

    def __init__(self, run: Run) -> None:
        self._schema = StructType.fromDDL(self._SCHEMA)
        self._table = UpsertTable(
            run.spark,
            run.path("latest_metrics"),
            self._schema,
            history.MODEL_KEY,
            history.RECENCY_ORDER,
        )
        rejected_schema = (
            self._schema[:4].add("raw_body", "string").add("reason", "string")
        )
        self._refused = AppendTable(
            run.spark, run.path("set_aside/metrics"), rejected_schema
        )

    def load(self, records_df: DataFrame) -> None:
        """Upsert the metrics records in `records_df`, quarantining any that are malformed or have no model name."""
        is_valid = col("readable") & isnotnull("model_name")
        rejection_reason = when(col("readable"), "no_model_name").otherwise(
            "unreadable"
        )
        with cached(
            history.metrics_records(records_df, col("body").alias("raw_body"))
        ) as metrics_df:
            rejected_df = (
                metrics_df.filter(~is_valid)
                .withColumn("reason", rejection_reason)
                .to(self._refused.schema)
            )
            jobs = [
                lambda: self._table.upsert(
                    metrics_df.filter(is_valid).to(self._schema)
                ),
                lambda: self._refused.write(rejected_df, self._refused.next_load()),
            ]
            run_in_parallel(records_df.sparkSession, jobs)

    def read(self) -> DataFrame:
        """Return the latest metrics, one row per run and model."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined records, deduplicated across loads, with their `raw_body` and `reason`."""
        return self._refused.read().drop(LOAD_NO).distinct()
