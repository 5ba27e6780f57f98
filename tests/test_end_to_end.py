import csv
import io
import json
import math
import random
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from plumbline import cli
from plumbline.errors import ArtifactError, DataError
from plumbline.housing import FEATURES, RAW_COLUMNS, RAW_NUMERIC_COLUMNS
from plumbline.operators import history
from plumbline.plans import business_review, data_stages, end_to_end
from plumbline.queries import files, files_sql, listings_sql
from plumbline.sources.run_records import read_run_records
from plumbline.sources.tables import open_table, read_table
from tests.brute_force import (
    DenseLinearModel,
    filter_complete_rows,
    sort_by_hash,
    number,
)
from tests.odd_data import to_csv_text, make_listing, make_source_file, write_tables
from tests.support import (
    collect_dicts,
    collect_by_key,
    only,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


def split_and_fit(
    rows: list[dict], *key_columns: str
) -> tuple[DenseLinearModel, list[dict]]:
    sorted_rows = sort_by_hash(rows, *key_columns)
    test_size = math.ceil(len(rows) / 5)
    return DenseLinearModel(sorted_rows[test_size:]), sorted_rows[:test_size]


def load_model_ready_listings(tables_dir: str) -> list[dict]:
    return filter_complete_rows(
        run_sql(tables_dir, listings_sql.MODEL_READY_ROWS).to_pylist()
    )


def test_files_to_predictions_matches_reference(spark, tables):
    source_files = read_rows(tables, "source_files")
    valid_file_names = {
        row["file_name"]
        for row in run_sql(tables, files_sql.FILE_VALIDATION_RESULTS).to_pylist()
        if not row["failed_rule"]
    }
    records = []
    for file in (
        file for file in source_files if file["file_name"] in valid_file_names
    ):
        reader = csv.DictReader(io.StringIO(file["content"].lstrip("\n"), newline=""))
        for line_no, row in enumerate(reader, 2):
            row |= dict(
                zip(
                    ["sale_year", "sale_month", "sale_day"],
                    map(int, row["date"].split()[0].split("-")),
                )
            )
            row |= {name: round(number(row[name]), 6) for name in RAW_NUMERIC_COLUMNS}
            row |= {
                "file_name": file["file_name"],
                "line_no": line_no,
                "state": row["statezip"].split()[0],
            }
            records.append(row)
    retained_rows = [row for row in records if not row["price"] <= 0]
    model, test_rows = split_and_fit(
        filter_complete_rows(retained_rows), "file_name", "line_no"
    )
    assert only(files.files_to_predictions(spark, tables)) == pytest.approx(
        {
            "model_name": "linear_regression",
            "landed_files": sum(bool(file["content"]) for file in source_files),
            "valid_files": len(valid_file_names),
            "input_rows": len(records),
            "dropped_rows": len(records) - len(retained_rows),
            "unusable_rows": len(retained_rows)
            - len(filter_complete_rows(retained_rows)),
            "train_rows": len(filter_complete_rows(retained_rows)) - len(test_rows),
            "test_rows": len(test_rows),
            "encoded_feature_count": len(model.names),
            **model.measure(test_rows),
            "predicted_rows": len(test_rows),
        }
    )


def test_stage_failure_aborts_run_and_preserves_earlier_outputs(spark, run, odd_tables):
    error_pages_df = read_table(spark, odd_tables, "source_files").filter(
        "content LIKE '<html>%'"
    )
    with pytest.raises(DataError, match="No file passed validation"):
        end_to_end.run_from_files(run, error_pages_df)
    assert data_stages.get_file_store(run).manifest().count() == 1
    assert only(run.open("set_aside/files").rows)["failed_rule"] == "required"
    assert collect_by_key(end_to_end.audit_trail(run), "stage").keys() == {
        "ingest",
        "validate",
    }
    assert not run.has(data_stages.MODEL_READY_TABLE)


def test_rerun_excludes_files_removed_from_source(spark, run):
    rng = random.Random(6)
    rows = [make_source_file(name, to_csv_text([make_listing(rng)])) for name in "ab"]
    source_files_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    end_to_end.prepare_files(run, source_files_df)
    assert (
        only(
            end_to_end.prepare_files(
                run, source_files_df.filter("file_name = 'b'")
            ).rows
        )["file_name"]
        == "b"
    )


def test_csv_run_records_stage_row_counts_and_order_independent_fingerprint(
    run, tmp_path
):
    rng = random.Random(7)
    rows = [make_listing(rng, street=f'{i} "A"\nWay') for i in range(40)]
    rows += [
        rows[0] | {"street": "the same sale"},
        make_listing(rng, price="0"),
        make_listing(rng, view="inf"),
    ]
    for name, ordered_rows in (("sales.csv", rows), ("turned.csv", rows[::-1])):
        (tmp_path / name).write_text(to_csv_text(ordered_rows), encoding="utf-8")
    end_to_end.run_from_csv(run, str(tmp_path / "sales.csv"), line_breaks=True)

    output_rows = [
        row | {"price": row["actual_price"]}
        for row in collect_dicts(end_to_end.load_rows_with_predictions(run))
    ]
    train_rows, test_rows = (
        [row for row in output_rows if row["split_name"] == split_name]
        for split_name in ("train", "test")
    )
    assert (
        len(train_rows),
        len(test_rows),
        {row["predicted_price"] for row in train_rows},
    ) == (32, 9, {None})
    assert [row["predicted_price"] for row in test_rows] == pytest.approx(
        DenseLinearModel(train_rows).predict(test_rows)
    )
    expected_summary = {
        "input_rows": 43,
        "dropped_rows": 1,
        "unusable_rows": 1,
    } | DenseLinearModel(train_rows).measure(test_rows)
    assert {name: output_rows[0][name] for name in expected_summary} == pytest.approx(
        expected_summary
    )
    input_counts = (
        end_to_end.audit_trail(run)
        .orderBy("stage_no")
        .select("input_row_count")
        .collect()
    )
    assert [count for (count,) in input_counts] == [43, 43, 43, 41, 32, 9, 9]

    fingerprint = json.loads(Path(run.path(data_stages.TABLE_MANIFEST)).read_text())[
        "fingerprint"
    ]
    data_stages.ingest_csv_table(run, str(tmp_path / "turned.csv"), line_breaks=True)
    assert run.read_record("ingest")["fingerprint"] == fingerprint


def test_validation_rejects_invalid_csv_before_transform(run, tmp_path):
    rng = random.Random(8)
    rows = [make_listing(rng), make_listing(rng, view="fine")]
    (tmp_path / "sales.csv").write_text(to_csv_text(rows), encoding="utf-8")
    with pytest.raises(
        DataError, match="Rule numeric is broken 1 time.* in column view.*'fine'"
    ):
        end_to_end.run_from_csv(run, str(tmp_path / "sales.csv"))
    assert (
        run.has(data_stages.RAW_TABLE)
        and run.has("reports/validation")
        and not run.has(data_stages.MODEL_READY_TABLE)
    )


def test_load_typed_csv_infers_schema_across_valid_files(spark, tmp_path):
    sale = make_listing(
        random.Random(9),
        date="2021-8-2 3:04:05",
        street=" 1 Way ",
        bedrooms="+3",
        floors="2",
        view="nan",
    )
    rows_by_file = {
        "a": [sale],
        "b": [sale | {"floors": "1_0.5", "view": "-inf"}],
        "failed": [sale | {"bedrooms": "many"}],
    }
    write_tables(
        tmp_path,
        {
            "source_files": [
                make_source_file(name, to_csv_text(rows))
                for name, rows in rows_by_file.items()
            ]
        },
    )
    typed_df = files.load_typed_csv(spark, str(tmp_path))
    assert typed_df.columns == ["file_name", "line_no", *RAW_COLUMNS, "inferred_types"]
    expected_types = ", ".join(
        ["string", "double", "integer", *["double"] * 11, *["string"] * 4]
    )
    common_values = (2, datetime(2021, 8, 2, 3, 4, 5), " 1 Way ", 3.0, expected_types)
    actual_df = typed_df.select(
        "file_name",
        "floors",
        "view",
        "line_no",
        "date",
        "street",
        "bedrooms",
        "inferred_types",
    )
    assert collect_sorted_tuples(actual_df) == [
        ("a", 2.0, None, *common_values),
        ("b", 10.5, -math.inf, *common_values),
    ]


def test_business_review_requires_completed_run_and_returns_all_reports(
    spark, run, small_tables
):
    model_ready = end_to_end.prepare_rows(
        run, open_table(spark, small_tables, "listings_raw"), ["row_id"]
    )
    with pytest.raises(
        ArtifactError,
        match="missing: predictions/linear_regression, models/.*records/metrics",
    ):
        business_review.review(run)
    end_to_end.split_and_train(run, model_ready, ["row_id"])
    reports = {
        name: collect_dicts(report_df)
        for name, report_df in business_review.review(run).items()
    }

    retained_count, test_count = (
        reports["summary"][0][name] for name in ("retained_rows", "evaluated_rows")
    )
    expected_totals = {
        "target_histograms": 2 * retained_count,
        "target_by_number": retained_count,
        "error_histogram": test_count,
    }
    assert {
        name: sum(row["listings"] for row in reports[name]) for name in expected_totals
    } == expected_totals
    (health,) = reports["model_health"]
    assert (health["train_row_count"], health["test_row_count"]) == (
        retained_count - test_count,
        test_count,
    )
    assert (
        reports["data_quality"][0]["drop_columns"] == "street, country, statezip, date"
    )
    assert len(reports["largest_misses"]) == 10 and all(reports.values())


def test_cli_runs_pipeline_from_source_directory(spark, tmp_path, capsys):
    rng = random.Random(4)
    source_dir = tmp_path / "feed"
    run_dir = str(tmp_path / "run")
    source_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (source_dir / name).write_text(
            to_csv_text([make_listing(rng) for _ in range(20)]), encoding="utf-8"
        )
    assert (
        cli.main(
            [
                "run",
                run_dir,
                "--files",
                str(source_dir),
                "--to-parquet",
                str(tmp_path / "summary"),
            ]
        )
        == 0
    )
    summary = only(spark.read.parquet(str(tmp_path / "summary")))
    assert (
        summary["valid_files"],
        summary["train_rows"],
        summary["predicted_rows"],
    ) == (2, 32, 8)

    assert (
        cli.main(
            [
                "score",
                run_dir,
                "--model",
                "ridge",
                "--parquet",
                str(tmp_path / "summary"),
            ]
        )
        == 1
    )
    assert "model was not found" in capsys.readouterr().err
    assert cli.main(["train", run_dir, "--model", "ridge"]) == 0
    assert {"ridge", "linear_regression"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )

    run_records = read_run_records(spark, str(tmp_path))
    model_keys = [("run", "linear_regression"), ("run", "ridge")]
    assert collect_sorted_tuples(
        history.health(run_records)
        .dropna()
        .select(*history.MODEL_KEY, "train_row_count", "test_row_count")
    ) == [(*model_key, 32, 8) for model_key in model_keys]
    assert collect_sorted_tuples(
        history.artifact_status(run_records, FEATURES.columns)
    ) == [(*model_key, "ok", None) for model_key in model_keys]
    assert cli.main(["history", str(tmp_path), "readiness"]) == 0
    assert "street, country, statezip, date" in capsys.readouterr().out


def test_cli_supports_arbitrary_column_names(spark, tmp_path):
    (tmp_path / "settings.yaml").write_text("""
        rules: {required: [when, outcome, area m.2, value, position, shape], non_empty: [value],
                numeric: [outcome, area m.2], datetime: [when], positive: [area m.2], warn_non_positive: [],
                warn_constant: {}}
        transform: {target: outcome, date: when, compound: shape, numeric: [area m.2, position],
                    categorical: [value], drop: []}
        features: {target: outcome, numeric: [area m.2, position], categorical: [value]}
        split: {test_share: 0.25, folds: 2}
        model: {forest: {trees: 2, depth: 2}, boosting: {rounds: 1}}
        review: {category: value, number: area m.2, context: [value, area m.2],
                 candidate_forest: {trees: 2, depth: 2}, importance_forest: {trees: 2, depth: 2}}
        """)
    rows = [
        f"2020-1-2 0:0:0,{10 * area + 100 * (area % 2)},{area},{'ab'[area % 2]},1,QV 1"
        for area in range(1, 41)
    ]
    (tmp_path / "rents.csv").write_text(
        "\n".join(["when,outcome,area m.2,value,position,shape", *rows])
    )
    (tmp_path / "new.csv").write_text("value,area m.2,position\nb,55.5,1\n")
    common_args = [str(tmp_path / "run"), "--settings", str(tmp_path / "settings.yaml")]
    assert (
        cli.main(["explore", *common_args, "--csv", str(tmp_path / "rents.csv")]) == 0
    )
    assert (
        cli.main(["run", *common_args, "--url", (tmp_path / "rents.csv").as_uri()]) == 0
    )
    assert cli.main(["run", *common_args, "--csv", str(tmp_path / "rents.csv")]) == 0
    assert (
        cli.main(
            [
                "score",
                *common_args,
                "--csv",
                str(tmp_path / "new.csv"),
                "--to-csv",
                str(tmp_path / "priced"),
            ]
        )
        == 0
    )
    (predictions_path,) = (tmp_path / "priced").glob("*.csv")
    assert (
        predictions_path.read_text()
        == "value,area m.2,position,predicted_outcome\nb,55.5,1,655\n"
    )
    assert cli.main(["review", *common_args, "business"]) == 0
    assert cli.main(["review", *common_args, "models"]) == 0


def test_cli_runs_built_in_jobs(spark, small_tables, tmp_path, capsys):
    assert cli.main(["job", "statistics.price_by_bedrooms", small_tables]) == 0
    assert "median_price" in capsys.readouterr().out
    assert cli.main(["job", "statistics.nothing", small_tables]) == 1
    assert (
        cli.main(
            [
                "job",
                "statistics.price_by_bedrooms",
                small_tables,
                "--to-csv",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "exists already" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    ["history {} winners", "run {}/run --files {}", "run {}/run --files-table {}"],
)
def test_cli_reports_missing_input(spark, tmp_path, capsys, command):
    assert cli.main([arg.format(tmp_path / "nowhere") for arg in command.split()]) == 1
    assert "found" in capsys.readouterr().err
