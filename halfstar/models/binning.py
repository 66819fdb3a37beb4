"""Discretize features into bin indices, since tree splits only distinguish between bins."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of distinct rows sampled for candidate thresholds. Split selection still uses
# all rows.
THRESHOLD_SAMPLE_ROWS = 100_000


def _equal_frequency_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Choose thresholds midway between values. A frequent value such as 0 takes at most one bin."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_counts = np.minimum(counts, len(column) / max_bins).cumsum()
    target_counts = np.arange(1, max_bins) * cumulative_counts[-1] / max_bins
    return np.unique(
        midpoints.take(cumulative_counts.searchsorted(target_counts), mode="clip")
    )


def find_bin_thresholds(
    df: DataFrame, feature_cols: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return ascending bin thresholds for each feature. The result is independent of row order."""
    row_hash = F.xxhash64(*feature_cols)
    (n_distinct,) = df.agg(F.approx_count_distinct(row_hash)).first()
    is_sampled = F.pmod(row_hash, max(n_distinct // THRESHOLD_SAMPLE_ROWS, 1)) == 0
    sample = df.where(is_sampled).select(
        [F.col(name).cast("double") for name in feature_cols]
    )
    return [
        _equal_frequency_thresholds(column.to_numpy(), max_bins)
        for column in sample.distinct().toArrow()
    ]


def bin_features(
    df: DataFrame, feature_cols: Sequence[str], thresholds: Sequence[np.ndarray]
) -> DataFrame:
    """Encode each row as `bins` (one byte per feature, so at most 256 bins) and its `rating`."""
    row_type = pa.binary(len(feature_cols))

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, rating = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            if not all(np.isfinite(column).all() for column in (*columns, rating)):
                raise ValueError(
                    "A forest needs a finite rating and features in every row"
                )
            bins = np.stack(
                [*map(np.searchsorted, thresholds, columns)], axis=1
            ).astype(np.uint8)
            packed = pa.Array.from_buffers(
                row_type, len(batch), [None, pa.py_buffer(bins)]
            )
            yield pa.record_batch({"bins": packed.cast(pa.binary()), "rating": rating})

    numeric_df = df.select(
        [F.col(name).cast("double") for name in (*feature_cols, "rating")]
    )
    return numeric_df.mapInArrow(bin_batches, "bins binary, rating double")
