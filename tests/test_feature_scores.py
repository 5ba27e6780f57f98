import math
import sys

import numpy as np
import pyarrow as pa
import pytest
from plumbline.housing import FEATURES
from plumbline.operators.inputs import complete_inputs
from plumbline.queries.features import mutual_information_knn
from plumbline.settings import Features
from tests import brute_force
from tests.support import read_rows, collect_sorted_tuples


def make_inputs(spark, y, kind=None, **numbers):
    features = Features("y", tuple(numbers), () if kind is None else ("kind",))
    columns = {
        "id": np.arange(len(y)),
        "y": y,
        **numbers,
        **({} if kind is None else {"kind": kind}),
    }
    return complete_inputs(spark.createDataFrame(pa.table(columns)), features), features


def test_knn_mutual_information_matches_brute_force(spark, tables):
    homes = brute_force.filter_complete_rows(read_rows(tables, "sold_homes"))
    columns = {
        name: np.array([row[name] for row in homes])
        for name in (*FEATURES.numeric, "price")
    }
    for name in FEATURES.categorical:
        levels = np.array([brute_force.level(row, name) for row in homes])
        columns |= {
            f"{name}_{value}": 1.0 * (levels == value) for value in set(levels) - {""}
        }
    prices = columns.pop("price")
    expected = {
        name: brute_force.neighbour_information(values, prices)
        for name, values in columns.items()
    }
    scores = dict(collect_sorted_tuples(mutual_information_knn(spark, tables)))
    assert scores == pytest.approx(expected, abs=0.03 + 2 / math.sqrt(len(homes)))
    assert min(scores.values()) >= 0
