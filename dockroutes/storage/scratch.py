"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics for broadcast decisions. Each application creates its own
subdirectory under ``spark.checkpoint.dir`` and deletes only that subdirectory on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dockroutes.session import overridden
from dockroutes.storage.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are no longer needed once a table is written; delete them to free disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_dirs:
        application_dir = f"{shared_dir.rstrip('/')}/dockroutes-{uuid.uuid4().hex}"
        fs, hadoop_path = get_fs_and_path(spark, application_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[cache_key] = application_dir
    return _application_dirs[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str = "job") -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope exits."""
    parent_dir = _scope_dir.get() or _get_application_dir(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running jobs."""
    scope_path = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, scope_path)
        fs.delete(hadoop_path, True)


def _write_scratch_table(
    df: DataFrame, spark: SparkSession, table_dir: str
) -> DataFrame:
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(table_dir)
    materialized_df = spark.read.schema(df.schema).parquet(table_dir)
    _table_dirs[materialized_df] = table_dir
    return materialized_df


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``spark`` (default: its session)."""
    spark = spark or df.sparkSession
    return _write_scratch_table(df, spark, new_scratch_path(spark, "table"))


def materialize_with_metrics(
    df: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_cols), spark), observation.get


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    table_dir = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_scratch_table(compute(), spark, table_dir)


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if table_dir := _table_dirs.pop(df, None):
            fs, hadoop_path = get_fs_and_path(df.sparkSession, table_dir)
            fs.delete(hadoop_path, True)
