"""Spark session configuration and helpers for running independent writes concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth an extra shuffle later in the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports only an average block size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mappings are sufficient for match keys, and the ICU tables take seconds to load in every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Batches and iterations repeat their plans, so cache generated code and share it between streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Directory count threshold for listing files in a distributed job, which has no benefit in local mode.
_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def build_session(
    app_name: str = "stewardry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with ``SETTINGS``. Sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.partition("[")[0] == "local"
        and spark.conf.get(_LISTING_THRESHOLD, None) is None
    ):
        spark.conf.set(_LISTING_THRESHOLD, 1000)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL ``settings`` overridden, so that the overrides do not affect concurrent jobs."""
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def thread_safe_cache(function: Callable) -> Callable:
    """Wrap ``cache`` in a lock, so that the first caller computes the value while concurrent callers wait."""
    cached, lock = cache(function), Lock()

    def wrapper(*args: Any) -> Any:
        with lock:
            return cached(*args)

    return wrapper
