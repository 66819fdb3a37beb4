"""Compute a forest's error as a function of its number of trees, in one pass over the data.

Each batch of rows traverses the forest's node table one tree at a time. This avoids a UDF per tree
in the query plan, and no row ever holds a prediction for every tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from halfstar.models.descent import make_staged_predictor

SUMS_SCHEMA = "n_trees int, n_rows bigint, baseline double, error double"


def squared_error_sums(
    model: RandomForestRegressionModel, df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return `n_rows` and the sums of `baseline` and squared `error`, per partition and `n_trees`.

    `df` must have a `features` struct, the `label` that the trees predict, and a `baseline` to
    compare against.
    """
    staged_sums = make_staged_predictor(df.sparkSession, model, model_path)
    tree_counts = np.arange(1, model.getNumTrees + 1, dtype=np.int32)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows, baseline, error = np.zeros(len(tree_counts), np.int64), *np.zeros(
            (2, len(tree_counts))
        )
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy()
            for index, total in enumerate(staged_sums(batch["features"].flatten())):
                error[index] += np.square(total / tree_counts[index] - labels).sum()
            n_rows += len(batch)
            baseline += batch["baseline"].to_numpy().sum()
        yield pa.record_batch(
            dict(n_trees=tree_counts, n_rows=n_rows, baseline=baseline, error=error)
        )

    return df.select("label", "baseline", "features").mapInArrow(
        aggregate_partition, SUMS_SCHEMA
    )
