"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Parameter sweeps and micro-batches generate identical code, so let Spark cache and reuse it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a batch session. Master, memory and parallelism are left to `spark-submit`.

    Results do not depend on these settings: the library works with any session and time zone.
    """
    builder = SparkSession.builder.appName("halfstar")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run callables that submit Spark jobs concurrently and return their results in input order.

    The final stages of an aggregation use few executors, so overlapping independent jobs improves
    cluster utilization. Jobs inherit the caller's job group, scheduler pool and scratch scope.
    Exceptions are raised only after all tasks finish, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
