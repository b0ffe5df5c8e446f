"""Staging of intermediate results in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once. This truncates its lineage,
protects it from executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from recohort.sources.files import HadoopFileSystem, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _run_folders:
        folder = HadoopFileSystem(spark, checkpoint_dir).new_folder(
            checkpoint_dir, "recohort-"
        )
        folder.remove_at_exit()
        _run_folders[key] = folder.path
    return _run_folders[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the scratch scope or application ends."""
    return f"{_scope.get() or _run_folder(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate during long runs."""
    parent = _run_folder(spark)
    folder = HadoopFileSystem(spark, parent).new_folder(parent, "scope-")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Eagerly materialize ``rows`` to a scratch table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    parent = _scope.get() or _run_folder(spark)
    folder = HadoopFileSystem(spark, parent).new_folder(parent, f"{name}-")
    # Staged data is mostly random IDs, which the default codec compresses poorly.
    rows.write.parquet(folder.path, mode="append", compression="zstd")
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _staged[staged_df] = folder
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. They cannot be read afterwards."""
    for df in staged_dfs:
        _staged.pop(df).remove()
