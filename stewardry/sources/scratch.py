"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the planner accurate
size statistics, so that later joins broadcast it only if it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stewardry.sources.files import HadoopFileSystem, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to this application's temporary folder inside it.
_scratch_folders: dict[str, str] = {}

# Storage path of each DataFrame returned by ``materialize`` that is still in use.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or _get_local_folder(sc)
    )


def _get_local_folder(sc: SparkContext) -> str:
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stewardry-"))
    return sc.getCheckpointDir()


def make_unique_path(folder: str, label: str) -> str:
    """Return a unique path under ``folder``."""
    return join(folder, f"{label}-{uuid4().hex}")


def _get_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = HadoopFileSystem(
            spark, shared_folder
        ).make_temporary_folder()
    return _scratch_folders[shared_folder]


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, deleted when the application or ``scratch_scope`` exits."""
    return make_unique_path(_scoped_folder.get() or _get_scratch_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    folder = make_scratch_path(spark, "scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        HadoopFileSystem(spark, folder).remove_own(folder)


def materialize(rows: DataFrame, label: str = "scratch") -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until the application or ``scratch_scope`` exits."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, label)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def read_in_session(spark: SparkSession, materialized_df: DataFrame) -> DataFrame:
    """Read a DataFrame returned by ``materialize`` in another session of the same application."""
    return spark.read.schema(materialized_df.schema).parquet(
        _materialized_paths[materialized_df]
    )


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result, which must not be read again. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(df, None):
        HadoopFileSystem(df.sparkSession, path).remove_own(path)


def materialize_measuring(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the given aggregate metrics, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items())),
        label,
    )
    return materialized_df, observation.get
