"""Spark session configuration and execution helpers."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load compiles more classes than the default cache holds, and streaming repeats the load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, those classes would be recompiled on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution (AQE) regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which are optional for all jobs."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks for a workload, with at most `max_per_task` units per task.

    Uses all cores as long as each gets at least `min_per_task` units. AQE sizes tasks by shuffle
    bytes, which underestimates CPU-bound work such as parsing.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(total_size / max_per_task), min(cores, total_size // min_per_task), 1
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before an error is raised, so none is still writing when the caller retries.
    """

    def inherit_local_properties(action: Callable[[], Any]) -> Callable[[], Any]:
        return inheritable_thread_target(spark)(action)

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_local_properties(action)) for action in actions]
    return [future.result() for future in futures]
