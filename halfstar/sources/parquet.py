"""Disk-efficient Parquet writes, using zstd compression and partitioning without a sort."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"

# A task buffers one row group per open file. Beyond the limit, Spark falls back to sorting.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 8
ROW_GROUP_BYTES = 16 << 20

_active_writes: Counter[SparkSession] = Counter()
_setting_lock = Lock()


@contextmanager
def _concurrent_writers_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already configures them.

    Spark rereads the setting during a write, so it stays set until the last active write finishes.
    """
    with _setting_lock:
        owns_conf = (
            spark in _active_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _setting_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, optionally partitioned by low-cardinality columns.

    Avoids Spark's default sort on the partition columns, which spills large tables to disk.
    """
    spark = df.sparkSession
    writer = df.write.option("compression", spark.conf.get(CODEC_SETTING, CODEC))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
    with _concurrent_writers_enabled(spark) if partition_by else nullcontext():
        writer.parquet(path)
