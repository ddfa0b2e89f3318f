"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Maximum partitions a task writes to concurrently; enough for a month of daily partitions.
MAX_CONCURRENT_WRITERS = 31

# Once a task reaches this open file limit, Spark sorts its remaining rows by partition.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Except for the time zone, these settings affect only performance, memory use and cleanup.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _CONCURRENT_WRITERS_CONF: str(MAX_CONCURRENT_WRITERS + 1),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load compiles several hundred classes, which would thrash the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column costs more than query planning for these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "meterlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's ``SETTINGS``, overridden by ``settings``.

    Memory, shuffle partitions, storage connectors and the metastore are deployment-specific and
    are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    Meter timestamps are timezone-naive. In any other time zone, dates, hours and durations would
    depend on the host and its daylight saving rules.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_unsorted_writes(spark: SparkSession) -> bool:
    """Enable concurrent output writers so that partitioned writes skip the sort.

    By default, a task buffers and sorts all of its rows, which takes about ten times their size in
    Parquet. A writer limit already set on the session is preserved. Return whether the effective
    limit allows unsorted writes.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_CONF, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_CONF, SETTINGS[_CONCURRENT_WRITERS_CONF])
    return int(spark.conf.get(_CONCURRENT_WRITERS_CONF)) > 1


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
