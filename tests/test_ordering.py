import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from plumbline.errors import DataError
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import (
    latest_per_key,
    top_n_per_group,
    with_running_total,
)
from plumbline.operators.quantiles import exact_percentiles
from plumbline.runtime import collect_at_most, run_in_parallel, create_small_dataframe
from tests.support import collect_by_key, only, physical_plan, collect_sorted_tuples

_random = random.Random(3)
_NAMES = ["hot"] * 5 + [None, "", *"abcdef"]
ROWS = [
    (
        _random.choice(_NAMES),
        row_id,
        _random.randint(1, 4),
        _random.choice([7.0, row_id / 3, None]),
    )
    for row_id in _random.sample(range(-300, 300), 500)
] + [("lone", 1000, 1, 2.5)]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark, ROWS, "name string, no long, weight long, measure double"
    )


def test_running_totals_follow_sort_order_within_each_group(rows, either_size):
    expected = []
    for name, row_id, *_ in ROWS:
        group = [row for row in ROWS if row[0] == name]
        expected.append(
            (
                row_id,
                sum(row[2] for row in group if row[1] > row_id),
                sum(row[2] for row in group),
                len(group),
            )
        )
    totals_df = with_running_total(rows, ["name"], [desc("no")], "weight")
    assert collect_sorted_tuples(
        totals_df.select("no", "before", "total", "members")
    ) == sorted(expected)


def test_ungrouped_running_total_assigns_global_row_numbers(rows, either_size):
    numbered_df = with_running_total(rows, [], ["no"]).select("before", "no")
    assert collect_sorted_tuples(numbered_df) == list(
        enumerate(sorted(row[1] for row in ROWS))
    )


def test_percentiles_are_interpolated_between_weighted_values(rows, either_size):
    quantiles = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.95, "most": 1}
    values = defaultdict(list)
    for name, _, weight, measure in ROWS:
        values[name] += [] if measure is None else [measure] * weight
    actual = collect_by_key(
        exact_percentiles(rows, "measure", quantiles, by=["name"], weight="weight"),
        "name",
    )
    assert actual.keys() == values.keys()
    for name, row in actual.items():
        assert [row[column] for column in quantiles] == pytest.approx(
            np.quantile(values[name], list(quantiles.values()))
        )
        assert (row["value_count"], row["mean_value"]) == pytest.approx(
            (len(values[name]), np.mean(values[name]))
        )


def test_percentiles_of_empty_input_are_null(rows):
    result_df = exact_percentiles(rows.limit(0), "measure", {"middle": 0.5})
    assert only(result_df) == {"value_count": 0, "mean_value": None, "middle": None}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(rows, either_size, how):
    lookup_df = (
        rows.filter("name != 'a'").groupBy("name").agg(F.min("no").alias("first"))
    )
    assert collect_sorted_tuples(
        join_lookup(rows, lookup_df, ["name"], ["no"], how)
    ) == collect_sorted_tuples(rows.join(lookup_df, "name", how))


def test_top_n_applies_partial_limit_before_shuffle(rows):
    top_df = top_n_per_group(rows.repartition(3), [desc("no")], 2, by=["name"])
    descending_ids = sorted(
        (row_id for name, row_id, *_ in ROWS if name == "hot"), reverse=True
    )
    assert collect_sorted_tuples(
        top_df.filter("name = 'hot'").select("place", "no")
    ) == [(1, descending_ids[0]), (2, descending_ids[1])]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions_df = create_small_dataframe(
        spark,
        [("old", 1, 1), (None, 1, 2), ("only", 2, 1)],
        "body string, id int, version int",
    )
    assert collect_sorted_tuples(
        latest_per_key(versions_df, ["id"], col("version"))
    ) == [(None, 1, 2), ("only", 2, 1)]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert sorted(collect_at_most(spark.range(5), 5, "numbers")) == [
        (i,) for i in range(5)
    ]
    with pytest.raises(DataError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(3).count, lambda: 1 / 0])
