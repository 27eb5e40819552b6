"""Spark session creation, scoped configuration overrides and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SETTINGS_LOCK = RLock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("fleetledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_submitted_settings() -> dict[str, str]:
    """Return the values that spark-submit or spark-defaults.conf sets for keys in ``DEFAULT_SETTINGS``."""
    return {
        name: value
        for name in DEFAULT_SETTINGS
        if (value := SparkContext.getSystemProperty(name))
    }


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set. The settings lock is held for the whole block."""
    with _SETTINGS_LOCK:
        unset_settings = {
            name: value
            for name, value in settings.items()
            if not spark.conf.get(name, None)
        }
        with _override_settings(spark, unset_settings):
            yield


def auto_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use one shuffle partition per core, unless a partition count is already configured.

    A streaming query's state keeps its initial partition count, which adaptive execution cannot
    adjust, and Spark's default of 200 suits neither a single machine nor a large cluster.
    """
    return unless_configured(
        spark, {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism}
    )


@contextmanager
def shuffles_of_at_least(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Like :func:`auto_shuffle_partitions`, but use at least ``partitions`` shuffle partitions."""
    with auto_shuffle_partitions(spark):
        with _override_settings(
            spark,
            {
                SHUFFLE_PARTITIONS: max(
                    int(spark.conf.get(SHUFFLE_PARTITIONS)), partitions
                )
            },
        ):
            yield


@contextmanager
def tasks_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap file splits and coalesced shuffle partitions at ``size`` bytes.

    Other threads are not blocked. If their blocks overlap, the cap is lifted when the block that set it exits.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        with _SETTINGS_LOCK:
            current_settings = {
                name: spark.conf.get(name, None) for name in _PARTITION_SIZE_SETTINGS
            }
            overrides = {
                name: size
                for name, value in current_settings.items()
                if not value or parse_bytes(value) > size
            }
            stack.enter_context(_override_settings(spark, overrides))
        yield


@contextmanager
def joins_split_at(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily make adaptive execution split every join partition over ``size`` bytes, not just skewed ones."""
    overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 0,
    }
    with _SETTINGS_LOCK, _override_settings(spark, overrides):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that one job's stragglers do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
