"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Line items compress to a few bytes each, so the default split has too many rows for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A month-partitioned table has a few hundred folders, which are faster to list on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A nightly run compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 32 << 20
# Per session: the original split size and the number of active ``small_splits`` contexts.
_split_size_refcounts: dict[SparkSession, tuple[str, int]] = {}
_split_size_lock = Lock()


def open_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings and any ``overrides`` applied."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tillstar").config(map=config).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(fn)) for fn in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so tasks can sort in memory. Contexts may overlap across threads."""
    with _split_size_lock:
        saved_size, refcount = _split_size_refcounts.get(spark) or (
            spark.conf.get(_SPLIT_SIZE),
            0,
        )
        _split_size_refcounts[spark] = saved_size, refcount + 1
        if spark._jconf.filesMaxPartitionBytes() > _MAX_SPLIT_BYTES:
            spark.conf.set(_SPLIT_SIZE, _MAX_SPLIT_BYTES)
    try:
        yield
    finally:
        with _split_size_lock:
            saved_size, refcount = _split_size_refcounts.pop(spark)
            if refcount > 1:
                _split_size_refcounts[spark] = saved_size, refcount - 1
            else:
                spark.conf.set(_SPLIT_SIZE, saved_size)
