"""Helpers for running Arrow and NumPy code in Spark tasks on bounded-size inputs."""

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.llm.arrays import find_run_starts
from halfstar.sources.files import Folder
from halfstar.sources.scratch import materialize, shared_folder

# Texts are processed in blocks of roughly this size to bound task memory usage.
BLOCK_BYTES = 2 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]

# Per-session state: the number of active `shuffle_cleanup` contexts and the setting to restore.
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def _add_library_archive(context: SparkContext) -> None:
    spark = SparkSession.active()
    archive = io.BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("halfstar"), "halfstar"):
            zip_file.writestr(name, source)
    folder = Folder(spark, shared_folder(spark)).make_temporary("library")
    name = f"halfstar-{uuid4().hex}.zip"
    Folder(spark, folder).write_new(name, archive.getvalue())
    context.addPyFile(f"{folder}/{name}")


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, even if it is only installed on the driver."""
    _add_library_archive(spark.sparkContext)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `function` with `mapInArrow`."""

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    grouped_data: GroupedData, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this library and apply `function` with `applyInArrow`. Group sizes must be bounded."""
    ship_library(grouped_data.session)
    return grouped_data.applyInArrow(lambda table: function(table), schema)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `block_bytes` of `text` data, plus at most one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = find_run_starts((np.cumsum(lengths) - lengths) // block_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` per block. Its first argument is the text column."""

    def apply_to_blocks(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            [texts, *extra_columns], ["text", *map(str, range(len(extra_columns)))]
        )
        blocks = iter_text_blocks([batch], block_bytes)
        return pa.concat_arrays([function(*block.columns) for block in blocks])

    ship_library(spark)
    return F.arrow_udf(apply_to_blocks, return_type)


def make_row_udf(
    spark: SparkSession, function: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a row-wise UDF for non-vectorisable searches. Rows are still serialised in batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return make_text_udf(spark, apply_to_rows, return_type, BLOCK_BYTES // 16)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by non-null integer keys so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(*(combined[key].to_numpy() for key in keys))[
            -1
        ]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of each job's shuffle files within this context.

    The setting is session-wide, so it is only restored when the last active context exits.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(
            spark, spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        _cleanup_ref_counts[spark] += 1
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings.pop(spark)
                )


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame with eager shuffle file cleanup enabled."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
