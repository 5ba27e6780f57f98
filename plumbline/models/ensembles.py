"""Grown trees as MLlib models, which predict inside the JVM, rank features and can be saved.

MLlib has no public constructor for them, so the trees are written in the form in which it saves its own, and loaded.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from plumbline.functions.histograms import Binning
from plumbline.models.linear import PREDICTION_COLUMN
from plumbline.runtime import new_work_dir, scratch_space, create_small_dataframe

VECTOR_COLUMN = "_vector"

Ensemble = RandomForestRegressionModel | GBTRegressionModel

# The spread of the labels within a node is not kept: neither predictions nor importances read it.
_NODE_DATA_SQL = """struct(
    int(id) AS id, prediction, double('NaN') AS impurity, array(count, sum, double('NaN')) AS impurityStats,
    bigint(count) AS rawCount, IF(leaf, -1D, gain) AS gain,
    int(IF(leaf, -1, left)) AS leftChild, int(IF(leaf, -1, left + 1)) AS rightChild,
    struct(int(IF(leaf, -1, feature)) AS featureIndex, IF(leaf, array(), array(border)) AS leftCategoriesOrThreshold,
           -1 AS numCategories) AS split) AS nodeData"""


def to_spark_ensemble(
    spark: SparkSession,
    kind: type[Ensemble],
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    binning: Binning,
) -> Ensemble:
    """A model that adds `PREDICTION` to rows whose `VECTOR` has the numbers and then the indicators."""

    def described(name: str, own: dict[str, int], **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {
            "impurity": "variance",
            "featuresCol": VECTOR_COLUMN,
            "predictionCol": PREDICTION_COLUMN,
        } | own
        return json.dumps(
            origin
            | {"uid": uuid.uuid4().hex, "paramMap": params, "defaultParamMap": {}}
            | sizes
        )

    # A forest divides the sum of its trees by this parameter.
    own = {"numTrees": len(trees)} if kind is RandomForestRegressionModel else {}
    whole = described(
        kind.__name__,
        own,
        numFeatures=len(binning.borders) + binning.indicators,
        numTrees=len(trees),
    )
    listed = [
        (no, described("DecisionTreeRegressionModel", {}), weight)
        for no, weight in enumerate(weights)
    ]
    members = create_small_dataframe(
        spark, listed, "treeID int, metadata string, weights double"
    )
    nodes = spark.createDataFrame(_build_node_table(trees, binning)).selectExpr(
        "int(tree_no) AS treeID", _NODE_DATA_SQL
    )
    with scratch_space(spark):
        folder = new_work_dir(spark)
        create_small_dataframe(spark, [(whole,)], "value string").coalesce(
            1
        ).write.text(f"{folder}/metadata")
        members.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        nodes.write.parquet(f"{folder}/data")
        return kind.read().session(spark).load(folder)


def _build_node_table(trees: Sequence[np.ndarray], binning: Binning) -> pa.Table:
    nodes = np.concatenate(trees)
    numbers = len(binning.borders)
    ids = np.concatenate([np.arange(len(tree)) for tree in trees])
    is_number = nodes["column"] < numbers
    borders = np.concatenate(
        [*(np.append(own, math.inf) for own in binning.borders), [0.5]]
    )
    cell = binning.starts()[np.minimum(nodes["column"], numbers)] + is_number * (
        nodes["low"] - 1
    )
    return pa.table(
        {
            "tree_no": np.cumsum(ids == 0) - 1,
            "id": ids,
            "leaf": nodes["left"] == ids,
            "prediction": nodes["sum"] / nodes["count"],
            "feature": np.where(is_number, nodes["column"], numbers + nodes["low"] - 1),
            "border": borders[cell],
            **{name: nodes[name].copy() for name in ("count", "sum", "gain", "left")},
        }
    )
