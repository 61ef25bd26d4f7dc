"""Utilities for storing intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from featuretide.session import is_local
from featuretide.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, falling back to a temporary one only in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="featuretide-")).as_uri()
    Folder(spark, temp_dir).create_until_exit()
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, to avoid recomputing an expensive result.

    The files are deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    scratch_dir = _scoped_scratch.get()
    if scratch_dir is None:
        scratch_dir = new_scratch_path(spark, "scratch")
        Folder(spark, scratch_dir).create_until_exit()
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files `materialize` wrote in this scope, so long-running jobs do not accumulate them."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        Folder(spark, scratch_dir).remove()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate results it materialized."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle.

    Steps inherit the caller's scratch scope and job group, so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
        return [future.result() for future in futures]
