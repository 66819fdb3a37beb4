"""Table size estimates and session limits that are available without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum scan size per task, and the minimum input size that justifies a task.
MIN_SCAN_BYTES = 4 << 20
MIN_TASK_BYTES = 128 << 10


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether the average size per shuffle partition is within the broadcast threshold."""
    spark = df.sparkSession
    return estimated_bytes(df) <= broadcast_limit(spark) * shuffle_partitions(spark)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table whose few small files would leave most cores idle.

    Use this before expensive per-row work. Any other table is returned unchanged, so this never
    shuffles more than a few MB per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_tasks = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if (
        2 * size_bytes >= n_tasks * MIN_SCAN_BYTES
        or not 0 < 2 * len(df.inputFiles()) <= n_tasks
    ):
        return df
    return df.repartition(n_tasks)
