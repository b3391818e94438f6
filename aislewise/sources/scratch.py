"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives Spark accurate sizes for join planning.
Each table is deleted when its `scratch_tables` block exits or, without one, when the Spark application ends.
"""

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.folders import resolve_hadoop_path, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_DIR_ENV_VAR = "AISLEWISE_SCRATCH_DIR"

# Materialization strategy for a DataFrame that an operator reuses: `materialize`, `lazily` or `scratch_tables`.
Materializer = Callable[[DataFrame], DataFrame]

_application_dirs: dict[tuple[str, str], str] = {}
_application_dirs_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Clusters must set one; local mode can fall back to the warehouse directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_SCRATCH_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir.rstrip("/")


def _get_or_create_application_dir(spark: SparkSession) -> str:
    """Get or create this application's unique scratch directory, which is deleted on JVM exit."""
    cache_key = (spark.sparkContext.applicationId, _get_checkpoint_dir(spark))
    with _application_dirs_lock:
        if cache_key not in _application_dirs:
            application_dir = f"{cache_key[1]}/{unique_name('aislewise')}"
            fs, path = resolve_hadoop_path(spark, application_dir)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _application_dirs[cache_key] = application_dir
        return _application_dirs[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`, which lasts no longer than the application."""
    return f"{_get_or_create_application_dir(spark)}/{unique_name(prefix)}"


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back, so it is computed only once."""
    spark = frame.sparkSession
    path = (
        f"{folder}/{unique_name('table')}"
        if folder
        else new_scratch_path(spark, "table")
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def lazily(frame: DataFrame) -> DataFrame:
    """Return `frame` with its lineage intact. This no-op `Materializer` suits computing a single result."""
    return frame


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` whose tables are deleted when the block exits.

    Each call creates its own uniquely named directory and deletes only that directory.
    """
    run_dir = new_scratch_path(spark, "run")
    fs, path = resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(path)
    try:
        yield partial(materialize, folder=run_dir)
    finally:
        fs.delete(path, True)
