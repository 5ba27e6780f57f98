"""Tests that duplicate detection filters out unique rows with a short hash and still returns exact results."""

import pytest
from pyspark.sql.functions import lit

from plumbline.housing import RAW_COLUMNS
from plumbline.operators import duplicates, splitting
from plumbline.plans import data_stages
from plumbline.runtime import checkpoint, create_small_dataframe
from plumbline.sources.csv_tables import write_csv
from tests.support import collect_sorted_tuples

CELLS = [
    ("a", None),
    (None, "a"),
    ("a", ""),
    ("a", None),
    (None, None),
    ("b", "c"),
    (None, None),
    ("a", None),
]


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicates_and_content_keys_are_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(duplicates, "row_hash", lambda schema, names: lit(7))
    df = create_small_dataframe(
        spark,
        [(row_id, *values) for row_id, values in enumerate(CELLS)],
        "id long, x string, y string",
    )
    assert collect_sorted_tuples(
        duplicates.find_first_duplicate(df, "id", ["x", "y"])
    ) == [(3, 3)]
    assert collect_sorted_tuples(
        duplicates.find_duplicate_rows(df, "id", ["x", "y"]).select("id", "first.id")
    ) == [(3, 0), (6, 4), (7, 0)]
    key_functions = splitting.with_content_key_in_place, splitting.with_content_key
    in_place_df, grouped_df = (
        add_key(df.drop("id"), "key").orderBy("key") for add_key in key_functions
    )
    assert (in_place_df.columns, in_place_df.collect()) == (
        grouped_df.columns,
        grouped_df.collect(),
    )


def test_csv_key_generation_and_duplicate_check_skip_grouping_unique_rows(
    spark, run, tmp_path, monkeypatch
):
    row_counts = []
    for module in (splitting, duplicates):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: row_counts.append(df.count()) or checkpoint(df),
        )
    source_df = spark.range(1003).selectExpr(
        *(f"string(id % 1000) AS {name}" for name in RAW_COLUMNS)
    )
    raw_df = data_stages.load_csv_table(
        run, write_csv(source_df, str(tmp_path / "table")).path
    ).rows
    assert (
        raw_df.count()
        == raw_df.select(data_stages.CONTENT_KEY).distinct().count()
        == 1003
    )
    assert (
        duplicates.find_duplicate_rows(
            raw_df, data_stages.CONTENT_KEY, RAW_COLUMNS
        ).count()
        == 3
    )
    assert row_counts == [3, 6]
