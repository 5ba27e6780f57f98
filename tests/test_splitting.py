import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plumbline.errors import DataError
from plumbline.operators.splitting import (
    TEST,
    split_by_key,
    split_without_key,
    with_folds,
)
from plumbline.plans import data_stages
from plumbline.queries.statistics import split_keyless_table
from plumbline.runtime import create_small_dataframe
from plumbline.sources.tables import StoredTable, open_table, read_table
from tests.brute_force import sort_by_hash
from tests.support import assert_tables_equal, physical_plan, collect_sorted_tuples


def ids_in_hash_order(count: int, seed: int) -> list[int]:
    return [
        row["id"]
        for row in sort_by_hash(
            [{"id": row_id} for row_id in range(count)], "id", seed=seed
        )
    ]


@pytest.mark.parametrize(
    ("count", "share", "test_rows"),
    [(8, 0.25, 2), (4091, 0.2, 819), (35, 0.2, 7), (100, 0.07, 8), (0, 0.2, 0)],
)
def test_split_assigns_first_rows_in_hash_order_to_test_set(
    spark, count, share, test_rows
):
    split = split_by_key(spark.range(count), ["id"], share, seed=7)
    assert (split.train_rows, split.test_rows) == (count - test_rows, test_rows)
    assert {row.id for row in split.side(TEST).collect()} == set(
        ids_in_hash_order(count, 7)[:test_rows]
    )
    assert "Exchange" not in physical_plan(split.rows)


def test_split_is_independent_of_partitioning(spark, either_size):
    split = split_by_key(spark.range(30_000).repartition(7), ["id"], 0.3, seed=1)
    assert {row.id for row in split.side(TEST).collect()} == set(
        ids_in_hash_order(30_000, 1)[:9000]
    )


def test_split_raises_when_duplicate_keys_prevent_exact_sizes(spark):
    with pytest.raises(DataError, match="not unique"):
        split_by_key(spark.range(10).select(lit(1).alias("id")), ["id"], 0.2, seed=42)


def test_folds_are_assigned_round_robin_in_hash_order(spark):
    folds_df = with_folds(spark.range(20_003).repartition(5), ["id"], 5, seed=9)
    assert dict(collect_sorted_tuples(folds_df)) == {
        row_id: position % 5
        for position, row_id in enumerate(ids_in_hash_order(20_003, 9))
    }


def test_keyless_split_preserves_duplicates_and_values(spark, either_size):
    rows = (
        [("hot", 1.0)] * 200
        + [(None, None)] * 3
        + [("", -0.0), ("", 0.0), ("", math.nan), ("a", None), (None, 1.0)]
    )
    rows += [(str(i), i / 7) for i in range(395)]
    df = create_small_dataframe(spark, rows, "`a.name` string, value double")
    split_rows = collect_sorted_tuples(split_without_key(df, 0.2, seed=42).rows)
    assert Counter(repr(row[:2]) for row in split_rows) == Counter(map(repr, rows))
    assert sum(split_name == TEST for *_, split_name in split_rows) == 121
    assert 20 < split_rows.count(("hot", 1.0, TEST)) < 60
    reversed_df = create_small_dataframe(spark, rows[::-1], df.schema).repartition(3)
    assert Counter(
        map(
            repr,
            collect_sorted_tuples(split_without_key(reversed_df, 0.2, seed=42).rows),
        )
    ) == Counter(map(repr, split_rows))


def test_keyless_split_preserves_lineitem_rows(spark, small_tables):
    lineitem_df = read_table(spark, small_tables, "lineitem")
    split_df = split_keyless_table(spark, small_tables)
    assert_tables_equal(split_df.drop("split_name"), lineitem_df)
    assert split_df.filter("split_name = 'test'").count() == math.ceil(
        lineitem_df.count() / 5
    )


def test_split_stage_writes_complete_splits_and_run_record(spark, run, odd_tables):
    homes = open_table(spark, odd_tables, "sold_homes")
    data_stages.split(run.using(split={"test_share": 0.5}), homes, ["home_id"])
    data_stages.split(run, homes, ["home_id"])
    train_df, test_df = (
        run.open(name).rows
        for name in (data_stages.TRAIN_TABLE, data_stages.TEST_TABLE)
    )
    assert_tables_equal(train_df.union(test_df), homes.rows)
    record = run.read_record("split")
    assert (record["train_row_count"], record["test_row_count"]) == (
        train_df.count(),
        math.ceil(homes.rows.count() / 5),
    )
    assert (record["input_path"], record["columns"], record["seed"]) == (
        homes.path,
        homes.rows.columns,
        42,
    )


def test_split_stage_requires_target_column_and_non_empty_splits(spark, run):
    with pytest.raises(DataError, match="missing required columns: price"):
        data_stages.split(run, StoredTable("ids", spark.range(9)), ["id"])
    with pytest.raises(DataError, match="0 train, 1 test"):
        data_stages.split(
            run,
            StoredTable("one", spark.range(1).withColumn("price", lit(1.0))),
            ["id"],
        )
    assert not run.has(data_stages.SPLIT_TABLE)
