from datetime import datetime

import pytest

from plumbline.errors import DataError
from plumbline.housing import ATTRIBUTE_COLUMNS, RAW_COLUMNS
from plumbline.plans import data_stages
from plumbline.plans.increments import DeliveryTables
from plumbline.queries import listings_sql
from plumbline.runtime import create_small_dataframe
from plumbline.sources.loads import AppendTable
from plumbline.sources.tables import StoredTable, read_table
from tests.support import assert_tables_equal, only, run_sql, collect_sorted_tuples

VALID_ROW = dict.fromkeys(RAW_COLUMNS, "3.0") | {
    "date": "2014-05-09 00:00:00",
    "city": " Alder ",
    "statezip": "QV 08103",
}


def make_raw_table(spark, *row_overrides: dict) -> StoredTable:
    rows = [
        (row_id, *(VALID_ROW | overrides).values())
        for row_id, overrides in enumerate(row_overrides, 1)
    ]
    schema = ", ".join(["row_id long", *(f"{name} string" for name in RAW_COLUMNS)])
    return StoredTable("made-up", create_small_dataframe(spark, rows, schema))


def test_transform_keeps_drops_or_rejects_each_row(spark, run):
    bad_date = {"date": "soon", "view": "?"}
    raw_table = make_raw_table(
        spark,
        {"price": "376000.0"},
        bad_date | {"price": "0"},
        bad_date | {"price": None},
        bad_date,
    )
    model_ready_table, record = data_stages.transform(run, raw_table, ["row_id"])
    assert only(model_ready_table.rows) == {
        "row_id": 1,
        **dict.fromkeys(ATTRIBUTE_COLUMNS, 3.0),
        **{
            "city": "Alder",
            "state": "QV",
            "zipcode": "08103",
            "sale_year": 2014,
            "sale_month": 5,
            "sale_day": 9,
        },
        "price": 376000.0,
    }
    rejected_rows = collect_sorted_tuples(run.open("set_aside/transform").rows)
    assert rejected_rows == [
        (3, "rejected", "price", None),
        (4, "rejected", "date", "soon"),
    ]
    assert [
        record[f"{kind}_row_count"]
        for kind in ("input", "output", "dropped", "rejected")
    ] == [4, 1, 1, 2]
    assert record["feature_columns"] == model_ready_table.rows.columns[1:-1]
    assert record["derived_columns"] == [
        "state",
        "zipcode",
        "sale_year",
        "sale_month",
        "sale_day",
    ]
    assert run.read_record("transform") == record


def test_finite_only_quarantines_non_finite_rows(spark, run):
    raw_table = make_raw_table(
        spark, {}, {"price": "nan"}, {"view": "-inf"}, {"price": "-inf"}
    )
    _, record = data_stages.transform(
        run.using(transform={"finite_only": True}), raw_table, ["row_id"]
    )
    assert [
        record[f"{kind}_row_count"] for kind in ("output", "unusable", "dropped")
    ] == [1, 2, 1]
    assert collect_sorted_tuples(
        run.open("set_aside/transform").rows.drop("outcome")
    ) == [(2, "price", "nan"), (3, "view", "-inf")]


def test_failed_transform_preserves_previous_output(spark, run):
    with pytest.raises(DataError, match="kept none of the rows"):
        data_stages.transform(run, make_raw_table(spark), ["row_id"])
    data_stages.transform(run, make_raw_table(spark, {}), ["row_id"])
    with pytest.raises(DataError, match="kept none of the rows"):
        data_stages.transform(
            run, make_raw_table(spark, {"price": "0"}, {"date": ""}), ["row_id"]
        )
    missing_columns_table = StoredTable(
        "made-up", make_raw_table(spark).rows.drop("statezip", "date", "street")
    )
    with pytest.raises(DataError, match="missing required columns: date, statezip"):
        data_stages.transform(run, missing_columns_table, ["row_id"])
    assert run.open(data_stages.MODEL_READY_TABLE).rows.count() == 1


def test_deliveries_are_appended_exactly_once_after_interrupted_run(
    spark, run, odd_tables, monkeypatch
):
    raw_df = read_table(spark, odd_tables, "listings_raw")
    original_write = AppendTable.write

    def fail_on_ledger_write(table, df, load_no):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_write(table, df, load_no)

    tables = DeliveryTables(run, raw_df, ["row_id"])
    tables.append_new(datetime(2021, 1, 1))
    first_run_output = tables.model_ready().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_ledger_write)
        tables.append_new(datetime(2022, 6, 1))
    assert_tables_equal(tables.model_ready(), first_run_output)

    tables = DeliveryTables(run, raw_df, ["row_id"])
    tables.append_new()
    ledger = tables.ledger().toArrow()
    tables.append_new()
    assert_tables_equal(tables.ledger(), ledger)
    assert_tables_equal(
        tables.model_ready(), run_sql(odd_tables, listings_sql.MODEL_READY_ROWS)
    )
    assert_tables_equal(
        tables.rejected().drop("delivery_id", "outcome"),
        run_sql(odd_tables, listings_sql.REJECTED_ROWS),
    )
