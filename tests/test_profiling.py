from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, isnull
from plumbline.housing import FEATURES, MODEL_NUMERIC_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS
from plumbline.operators.profiling import describe, histogram
from plumbline.operators.sketches import (
    estimate_distinct_counts,
    estimate_frequent_values,
    estimate_percentiles,
)
from plumbline.plans.exploration import explore
from plumbline.queries import features, listings, statistics
from plumbline.runtime import create_small_dataframe
from plumbline.sources.tables import read_table
from tests.brute_force import is_finite, level, number
from tests.support import (
    collect_dicts,
    collect_by_key,
    only,
    read_rows,
    collect_sorted_tuples,
)


def assert_rank_within(values, estimate: float, quantile: float) -> None:
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_describe_handles_sparse_and_all_null_columns(spark):
    values = [(1, 4.0, None), (2, None, None), (3, None, None), (10, None, None)]
    df = create_small_dataframe(spark, values, "a int, b float, c int")
    summary = describe(df, ["a", "b", "c"]).select(
        "column_name", "value_count", "p50", "p75", isnull("std_value")
    )
    assert collect_sorted_tuples(summary) == [
        ("a", 4, 2.5, 4.75, False),
        ("b", 1, 4.0, 4.0, True),
        ("c", 0, None, None, True),
    ]
    assert collect_sorted_tuples(
        describe(df.limit(0), ["a"]).select("value_count", "mean_value")
    ) == [(0, None)]


def test_histogram_edges(spark, either_size):
    values = [("wide", value) for value in (0.0, 1.0, 1.0, 4.0, None)] + [("flat", 7.0)]
    bins = histogram(
        create_small_dataframe(spark, values, "name string, x double"),
        "x",
        4,
        by=["name"],
    ).drop("upper_edge")
    assert [row[2:] for row in collect_sorted_tuples(bins)] == [
        (6.5, 0),
        (6.75, 0),
        (7, 1),
        (7.25, 0),
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_exploration_produces_supplementary_reports(spark, run, odd_tables):
    reports = explore(run, read_table(spark, odd_tables, "listings_raw"), "row_id")
    lowest_ids = sorted(row["row_id"] for row in read_rows(odd_tables, "listings_raw"))[
        :2
    ]
    assert (
        sorted(collect_by_key(run.open("reports/exploration/preview").rows, "row_id"))
        == lowest_ids
    )
    assert reports["non_positive_target"].count() == 3
    assert {row["dimension"] for row in collect_dicts(reports["value_counts"])} == {
        "country",
        "city",
        "state",
    }


def test_approx_percentiles_are_within_rank_error_bound(spark, tables):
    homes = read_rows(tables, "sold_homes")
    estimates = collect_dicts(statistics.approx_numeric_quantiles(spark, tables))
    assert len(estimates) == 5 * len(MODEL_NUMERIC_COLUMNS)
    for row in estimates:
        values = [
            home[row["column_name"]]
            for home in homes
            if is_finite(home[row["column_name"]])
        ]
        assert row["value_count"] == len(values)
        assert_rank_within(values, row["estimate"], row["percent"] / 100)


def test_approx_city_medians_are_within_rank_error_bound(spark, tables):
    prices = defaultdict(list)
    for row in read_rows(tables, "listings_raw"):
        if (
            level(row, "city")
            and is_finite(price := number(row["price"]))
            and price > 0
        ):
            prices[level(row, "city")].append(price)
    estimates = collect_by_key(listings.approx_city_medians(spark, tables), "city")
    assert estimates.keys() == prices.keys()
    for city, row in estimates.items():
        assert (row["listings"], row["mean_price"]) == pytest.approx(
            (len(prices[city]), np.mean(prices[city]))
        )
        assert_rank_within(prices[city], row["median_estimate"], 0.5)


@pytest.mark.parametrize("folder", ["medium_tables", "odd_tables"])
def test_approx_counts_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw_rows = read_rows(folder, "listings_raw")
    exact_counts = {
        name: Counter(filter(None, (level(row, name) for row in raw_rows)))
        for name in RAW_COLUMNS
    }
    distinct_counts = collect_by_key(
        listings.approx_distinct_counts(spark, folder), "column_name"
    )
    for name, counts in exact_counts.items():
        assert distinct_counts[name]["value_count"] == counts.total()
        assert distinct_counts[name]["distinct_estimate"] == pytest.approx(
            len(counts), rel=0.05, abs=2
        )

    frequent_values = {
        (name, value): count
        for name, value, count in collect_sorted_tuples(
            listings.approx_frequent_values(spark, folder)
        )
    }
    heavy_hitters = {
        (name, value)
        for name in TEXT_COLUMNS
        for value, count in exact_counts[name].items()
        if count > 0.002 * len(raw_rows)
    }
    assert heavy_hitters <= frequent_values.keys()
    for (name, value), estimate in frequent_values.items():
        assert (
            exact_counts[name][value]
            >= 0.001 * len(raw_rows)
            >= abs(estimate - exact_counts[name][value])
        )


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    text_col = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' ELSE string(id) END"
    )
    df = spark.range(0, 450_000, numPartitions=6).withColumn("text", text_col)
    distinct_estimate = only(estimate_distinct_counts(df, ["text"]))[
        "distinct_estimate"
    ]
    assert distinct_estimate == pytest.approx(299_002, rel=0.05)
    assert (
        only(estimate_distinct_counts(df.union(df).repartition(5), ["text"]))[
            "distinct_estimate"
        ]
        == distinct_estimate
    )
    frequent_values = dict(
        collect_sorted_tuples(
            estimate_frequent_values(df, ["text"], share=0.002).drop("column_name")
        )
    )
    assert frequent_values == pytest.approx({"hot": 150_000, "warm": 1000}, abs=450)
    for row in collect_dicts(estimate_percentiles(df, ["id"], [25, 95])):
        assert_rank_within(np.arange(450_000), row["estimate"], row["percent"] / 100)
