"""Global ranking and quantiles that avoid shuffling a large table into a single partition."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.partitions import row_index_in_partition
from halfstar.sources.scratch import materialize

# Tables known to have at most this many rows are sorted in a single task.
MAX_ROWS_FOR_ONE_TASK = 200_000

# Maximum number of distinct values to collect to the driver. Beyond it, the search is distributed.
MAX_COLLECTED_VALUES = 10_000

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally and add `_range` (partition ID) and `_row` (index within the partition).

    The result is materialized because Spark resamples the range boundaries on every sort. Using
    the input partition ID as the last sort key lets heavily repeated keys span several partitions.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    position_cols = F.spark_partition_id().alias(
        "_range"
    ), row_index_in_partition().alias("_row")
    return materialize(sorted_df.select(*df.columns, *position_cols))


def _partition_offsets(partitioned_df: DataFrame, weight: Column) -> list[int]:
    """Return the cumulative weight before each partition, followed by the total weight."""
    weights = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    return [
        0,
        *accumulate(
            weights.get(index, 0) for index in range(max(weights, default=0) + 1)
        ),
    ]


def _partition_offset_column(offsets: Sequence[int]) -> Column:
    return F.lit(list(offsets)).cast("array<bigint>")[F.col("_range")]


def with_row_number(
    df: DataFrame, order: SortOrder, data_type: str = "bigint"
) -> DataFrame:
    """Add `place`, the 1-based global row number in the given sort order."""
    partitioned_df = _range_partition(df, order)
    row_number = (
        _partition_offset_column(_partition_offsets(partitioned_df, F.lit(1)))
        + F.col("_row")
        + 1
    )
    return partitioned_df.select(*df.columns, row_number.cast(data_type).alias("place"))


def with_row_number_known_count(
    df: DataFrame, order: SortOrder, n_rows: int
) -> DataFrame:
    """Like `with_row_number`, for input that is expensive to compute and has a known row count."""
    if n_rows > MAX_ROWS_FOR_ONE_TASK:
        return with_row_number(materialize(df), order)
    sorted_df = df.repartition(1).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("place", row_index_in_partition() + 1))


def rank_by_count(df: DataFrame, key: str, data_type: str = "bigint") -> DataFrame:
    """Add `place`, the row number by `n` descending, then `key` ascending with nulls last."""
    return with_row_number(df, [F.desc("n"), F.asc_nulls_last(key)], data_type)


def top_with_ties(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by `rank_col` descending, with their rank as `place`.

    Ties are included, so the result may exceed `k` rows. Only the `k` largest values are gathered
    into an array; a row's rank is the first position of its value in that array.
    """
    top_df = df.select(rank_col).orderBy(F.desc(rank_col)).limit(k)
    top_values = top_df.agg(F.sort_array(F.collect_list(rank_col), asc=False)).scalar()
    ranked_df = df.withColumn(
        "place", F.array_position(top_values, F.col(rank_col)).cast("int")
    )
    return ranked_df.where(F.col("place") > 0)


def top_k_per_group(df: DataFrame, key: str, order: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows per key, with their row number as `place`.

    Spark applies the limit in each task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """Return the first `n` rows with their `place`. The other columns break ties in `order_by`."""
    order = [*order_by, *[name for name in df.columns if name not in order_by]]
    head_df = (
        df.orderBy(*order).limit(n).agg(F.sort_array(F.collect_list(F.struct(*order))))
    )
    indexed_df = head_df.toDF("rows").select(F.posexplode("rows").alias("index", "row"))
    columns = [F.col("row")[name].alias(name) for name in df.columns]
    return indexed_df.select((F.col("index") + 1).alias("place"), *columns)


def exact_quantiles(
    df: DataFrame, column: str, points: Sequence[Fraction], weight: Column | int = 1
) -> list[float]:
    """Return linearly interpolated quantiles of the non-null values, or [] if there are none.

    Spark's built-in exact percentile gathers every distinct value in one task. That is fine for
    half-star ratings, but a text export may contain any decimal. Each row counts `weight` times.
    """

    def bounding_positions(n: int) -> list[int]:
        return [
            1 + round_fn((n - 1) * point)
            for point in points
            for round_fn in (floor, ceil)
        ]

    values = df.dropna(subset=column).groupBy(F.col(column).alias("value"))
    counts_df = values.agg(F.sum(F.lit(weight)).alias("count")).where("count > 0")
    value_counts = sorted(counts_df.limit(MAX_COLLECTED_VALUES + 1).collect())
    if not value_counts:
        return []
    if len(value_counts) <= MAX_COLLECTED_VALUES:
        cum_counts = list(accumulate(count for _, count in value_counts))
        n, values = cum_counts[-1], [
            value_counts[bisect_left(cum_counts, pos)].value
            for pos in bounding_positions(cum_counts[-1])
        ]
    else:
        n, values = _values_at_positions(counts_df, bounding_positions)
    return [
        low if low == high else low + float((n - 1) * point % 1) * (high - low)
        for point, low, high in zip(points, values[::2], values[1::2])
    ]


def _values_at_positions(
    counts_df: DataFrame, get_positions: Callable[[int], list[int]]
) -> tuple[int, list]:
    """Return the total `count` and the `value` at each sorted position in `get_positions(total)`."""
    partitioned_df = _range_partition(counts_df, ["value"])
    offsets = _partition_offsets(partitioned_df, F.col("count"))
    positions = get_positions(offsets[-1])
    candidates_df = partitioned_df.where(
        F.col("_range").isin([bisect_left(offsets, pos) - 1 for pos in positions])
    )
    running_count = F.sum("count").over(Window.partitionBy("_range").orderBy("_row"))
    cumulative_df = candidates_df.withColumn(
        "end", _partition_offset_column(offsets) + running_count
    )
    values_df = cumulative_df.agg(
        *[F.min(F.when(F.col("end") >= pos, F.col("value"))) for pos in positions]
    )
    return offsets[-1], list(values_df.first())
