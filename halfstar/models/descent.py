"""Vectorized random forest inference: traverse one tree at a time for a whole batch of rows.

This keeps the current tree's nodes in the CPU cache, whereas row-by-row scoring visits every tree
for each row.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.scratch import scratch_path, scratch_scope


def load_node_table(
    spark: SparkSession, model: RandomForestRegressionModel, model_path: str | None
) -> pa.Table:
    """Load the forest's nodes, sorted by `tree` and `id`. A leaf's `left` and `right` are its `id`.

    The nodes are read from the table that MLlib saves, which is no larger than the model.
    """
    with scratch_scope(spark):
        if not model_path:
            model.save(model_path := scratch_path(spark, "forest"))
        raw_nodes = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = raw_nodes.selectExpr(
            "treeID AS tree",
            "id",
            "prediction",
            "if(leftChild < 0, id, leftChild) AS `left`",
            "if(leftChild < 0, id, rightChild) AS `right`",
            "greatest(split.featureIndex, 0L) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS cut",
        ).toArrow()
    return nodes.sort_by([("tree", "ascending"), ("id", "ascending")])


def make_staged_predictor(
    spark: SparkSession, model: RandomForestRegressionModel, model_path: str | None
) -> Callable[[Sequence[pa.Array]], Iterator[np.ndarray]]:
    """Build a function that takes feature columns and yields cumulative sums of tree predictions.

    The same array is yielded after each tree and updated in place.
    """
    tree, _, values, left, right, feature, threshold = map(
        np.asarray, load_node_table(spark, model, model_path)
    )
    _, roots = np.unique(tree, return_index=True)
    children = (np.stack([right, left], axis=1) + roots[tree, None]).ravel()
    max_depth = model.getMaxDepth()
    # Indices are always in bounds, and NumPy gathers about twice as fast in "wrap" mode.
    take = partial(np.ndarray.take, mode="wrap")

    def staged_sums(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        features = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in columns], axis=1
        )
        if np.isnan(features).any():
            raise ValueError(
                "A forest cannot score a row whose features are null or NaN"
            )
        row_offsets = np.arange(0, features.size, len(columns))
        total = np.zeros(len(features))
        for root in roots:
            nodes = np.full(len(features), root)
            for _ in range(max_depth):
                flat_idx = take(feature, nodes)
                flat_idx += row_offsets
                goes_left = take(features, flat_idx) <= take(threshold, nodes)
                nodes += nodes
                nodes += goes_left
                nodes = take(children, nodes)
            total += take(values, nodes)
            yield total

    return staged_sums


def forest_prediction_column(
    spark: SparkSession,
    model: RandomForestRegressionModel,
    model_path: str,
    feature_cols: Sequence[str],
) -> Column:
    """Return a column of predictions from `feature_cols`, bit-identical to the saved model's."""
    staged_sums = make_staged_predictor(spark, model, model_path)
    n_trees = model.getNumTrees

    @F.arrow_udf("double")
    def mean(*columns: pa.Array) -> pa.Array:
        *_, total = staged_sums(columns)
        return pa.array(total / n_trees)

    return mean(*[F.col(name).cast("double") for name in feature_cols])
