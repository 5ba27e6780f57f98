"""Command-line interface for end-to-end runs, individual stages, reviews and built-in jobs."""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline import housing
from plumbline.errors import PlumblineError, SettingsError
from plumbline.operators import history
from plumbline.plans import (
    business_review,
    data_stages,
    end_to_end,
    exploration,
    model_selection,
    model_stages,
)
from plumbline.plans.run import Run
from plumbline.settings import MODEL_NAMES, load_settings
from plumbline.sources import files
from plumbline.sources.csv_tables import read_csv, write_csv
from plumbline.sources.fetching import download
from plumbline.sources.offers import source_files_from_urls, list_source_files
from plumbline.sources.run_records import read_run_records
from plumbline.sources.tables import open_parquet, write_table

_HISTORY_REPORTS = {
    "metrics": history.metrics_records,
    "health": history.health,
    "readiness": history.readiness,
    "winners": history.winners_per_run,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print or write its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("plumbline").getOrCreate()
    try:
        output_path = options.to_parquet or options.to_csv
        if output_path and files.exists(spark, output_path):
            raise SettingsError(
                f"{output_path} exists already; name a new path for the result."
            )
        result = options.command(spark, options)
        if options.to_parquet:
            write_table(result, options.to_parquet)
        elif options.to_csv:
            write_csv(result, options.to_csv)
        else:
            result.show(40, truncate=False)
    except PlumblineError as error:
        print(f"plumbline: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline, from raw data to an evaluated model and saved predictions."""
    run = _open_run(spark, options)
    if options.csv:
        end_to_end.run_from_csv(run, options.csv, line_breaks=options.line_breaks)
        return end_to_end.audit_trail(run).orderBy("stage_no")
    if options.csv_url:
        end_to_end.run_from_address(run, options.csv_url, options.source_name)
        return end_to_end.audit_trail(run).orderBy("stage_no")
    if options.files_table:
        return end_to_end.run_from_files(
            run, open_parquet(spark, options.files_table).rows
        )
    if options.files:
        return end_to_end.run_from_files(
            run, list_source_files(spark, options.files, options.source_name), download
        )
    return end_to_end.run_from_files(
        run, source_files_from_urls(spark, options.url, options.source_name), download
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and evaluate a model, such as a challenger, on a run's saved train/test split."""
    run = _open_run(spark, options)
    train = run.open(data_stages.TRAIN_TABLE)
    test = run.open(data_stages.TEST_TABLE)
    end_to_end.train_and_test(
        run, train, test, run.read_record("transform")["key_columns"]
    )
    return model_stages.load_metrics(run)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score new rows with a run's saved model."""
    run = _open_run(spark, options)
    if options.csv:
        table = read_csv(spark, options.csv, line_breaks=options.line_breaks)
    else:
        table = open_parquet(spark, options.parquet)
    return model_stages.score(
        run, model_stages.load_model(run), table, options.name
    ).table.rows


def _run_review(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the business review or model review for a completed run."""
    run = _open_run(spark, options)
    if options.topic == "business":
        return business_review.review(run)["summary"]
    train = run.open(data_stages.TRAIN_TABLE)
    test = run.open(data_stages.TEST_TABLE)
    return model_selection.review(
        run, train, test, run.read_record("transform")["key_columns"]
    )["recommendation"]


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a raw CSV table before any validation rules are applied."""
    run = _open_run(spark, options)
    raw_table = data_stages.load_csv_table(
        run, options.csv, line_breaks=options.line_breaks
    )
    return exploration.explore(run, raw_table.rows, data_stages.CONTENT_KEY)[
        "columns"
    ].orderBy("column_no")


def _run_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on all runs in a directory."""
    return _HISTORY_REPORTS[options.report](
        read_run_records(spark, options.runs)
    ).orderBy("run_id")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in job, such as listings.top_cities, on a directory of home-sales tables."""
    module_name, _, function_name = options.name.partition(".")
    try:
        job = getattr(
            importlib.import_module(f"plumbline.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise SettingsError(f"There is no job named {options.name}.") from error
    return job(spark, options.tables)


def _open_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    settings = (
        load_settings(options.settings, housing.RUN_SETTINGS)
        if options.settings
        else housing.RUN_SETTINGS
    )
    run = Run(spark, options.folder, settings)
    return run.using(model={"name": options.model}) if options.model else run


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_group = output_args.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet",
        metavar="PATH",
        help="write the result to this new path instead of showing it",
    )
    output_group.add_argument("--to-csv", metavar="PATH", help="the same as CSV")

    run_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    run_args.add_argument(
        "folder", help="the folder in which the run keeps its outputs"
    )
    run_args.add_argument(
        "--settings",
        metavar="YAML",
        help="settings that differ from those for home sales",
    )
    run_args.add_argument(
        "--model",
        choices=MODEL_NAMES,
        help="the model, instead of the one in the settings",
    )
    multiline_help = "whether quoted cells of a --csv table may span lines; ruling that out reads it faster"
    run_args.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        default=True,
        help=multiline_help,
    )

    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, run_args)
    run_parser.add_argument(
        "--source-name", default="feed", help="the source to name in the manifest"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="FOLDER", help="CSV files, each passed or failed on its own"
    )
    source_group.add_argument("--url", nargs="+", help="the addresses of such files")
    source_group.add_argument(
        "--files-table",
        metavar="PATH",
        help="a Parquet table of such files with their content",
    )
    source_group.add_argument(
        "--csv", metavar="PATH", help="one CSV table of any size, validated as a whole"
    )
    source_group.add_argument(
        "--csv-url",
        metavar="ADDRESS",
        help="the same as one file, which is landed first",
    )

    add_command("train", _run_train, run_args)

    score_parser = add_command("score", _run_score, run_args)
    score_parser.add_argument(
        "--name",
        default="batch",
        help="the name under which the predictions are stored",
    )
    input_group = score_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--csv", metavar="PATH")
    input_group.add_argument("--parquet", metavar="PATH")

    add_command("review", _run_review, run_args).add_argument(
        "topic", choices=["business", "models"]
    )

    add_command("explore", _run_explore, run_args).add_argument(
        "--csv", metavar="PATH", required=True
    )

    history_parser = add_command("history", _run_history, output_args)
    history_parser.add_argument("runs", help="the folder that holds the run folders")
    history_parser.add_argument("report", choices=_HISTORY_REPORTS)

    job_parser = add_command("job", _run_job, output_args)
    job_parser.add_argument("name")
    job_parser.add_argument("tables")
    return parser
