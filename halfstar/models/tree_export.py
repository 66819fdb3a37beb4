"""Export trees in MLlib's random forest persistence format so they can be loaded as an MLlib model."""

import json
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from halfstar.models.levelwise import TreeArrays
from halfstar.sources.scratch import scratch_path, scratch_scope

# Predictions and feature importances don't need node variance, so the sum of squares is not computed.
NODE_DATA_SQL = """struct(
    int(id) AS id, if(n > 0, total / n, 0D) AS prediction, double('NaN') AS impurity,
    array(n, total, double('NaN')) AS impurityStats, bigint(n) AS rawCount,
    if(gain > 0, gain, -1D) AS gain,
    int(if(gain > 0, child, -1)) AS leftChild, int(if(gain > 0, child + 1, -1)) AS rightChild,
    struct(
        int(if(gain > 0, feature, -1)) AS featureIndex,
        if(gain > 0, array(cut), array()) AS leftCategoriesOrThreshold, -1 AS numCategories
    ) AS split
) AS nodeData"""


def _build_node_table(
    trees: TreeArrays, tree_id: int, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    """Build a table of one tree's nodes, numbered in breadth-first order."""
    split_nodes = np.flatnonzero(trees.gain[tree_id])
    nodes = np.sort(np.concatenate([[1], 2 * split_nodes, 2 * split_nodes + 1]))
    feature, split_bin, gain, node_stats = (values[tree_id, nodes] for values in trees)
    return pa.table(
        {
            "tree": np.full(len(nodes), tree_id),
            "id": np.arange(len(nodes)),
            "child": nodes.searchsorted(2 * nodes),
            "feature": feature,
            "cut": [
                thresholds[f][b] if g else 0.0
                for f, b, g in zip(feature, split_bin, gain)
            ],
            "gain": gain,
            "n": node_stats.real,
            "total": node_stats.imag,
        }
    )


def as_mllib_model(
    spark: SparkSession,
    trees: TreeArrays,
    thresholds: Sequence[np.ndarray],
    regressor: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Convert the trees to an MLlib model on unbinned features, with the params set on `regressor`."""
    n_trees = len(trees.gain)
    explicit_params = [param for param in regressor.params if regressor.isSet(param)]

    def build_metadata(model_class: str, params: dict, **extra_fields: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_class}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{model_class}_{uuid4().hex[:12]}",
                "paramMap": {**params, "impurity": "variance"},
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {param.name: regressor.getOrDefault(param) for param in explicit_params}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        params,
        numFeatures=len(thresholds),
        numTrees=n_trees,
    )
    trees_metadata = {
        "treeID": np.arange(n_trees, dtype=np.int32),
        "metadata": [
            build_metadata("DecisionTreeRegressionModel", {}) for _ in range(n_trees)
        ],
        "weights": np.ones(n_trees),
    }
    nodes_df = spark.createDataFrame(
        pa.concat_tables(
            _build_node_table(trees, t, thresholds) for t in range(n_trees)
        )
    )
    with scratch_scope(spark):
        path = scratch_path(spark, "forest")
        spark.createDataFrame(pa.table({"value": [forest_metadata]})).write.text(
            f"{path}/metadata"
        )
        spark.createDataFrame(pa.table(trees_metadata)).write.parquet(
            f"{path}/treesMetadata"
        )
        nodes_df.selectExpr("int(tree) AS treeID", NODE_DATA_SQL).write.parquet(
            f"{path}/data"
        )
        return RandomForestRegressionModel.load(path)
