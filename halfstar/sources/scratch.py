"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage, and tells later joins its true size.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_in_parallel
from halfstar.sources.files import Folder
from halfstar.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


@cache
def _session_folder(spark: SparkSession) -> str:
    return Folder(spark, shared_folder(spark)).make_temporary("halfstar")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the `with` block when it exits."""
    with Folder(spark, _session_folder(spark)).temporary("scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when its `scratch_scope` or the application exits."""
    return f"{_scope_folder.get() or _session_folder(spark)}/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, or a scratch path otherwise."""
    return str(out_dir) if out_dir else scratch_path(spark, "output")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and return a scan of that table.

    The `partition_by` columns come last in the result, and filters on them prune partitions.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    write_parquet(rows, path, partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Ignore any others."""
    for df in tables:
        if path := _table_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed writes, between large steps of a long job.

    Spark removes them only after a driver garbage collection, which may be 30 minutes away.
    Shuffles still referenced by a live DataFrame are retained.
    """
    # Spark retains a reference to its latest job, so run a trivial job first to replace it.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )
