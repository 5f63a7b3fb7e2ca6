"""Scratch space for intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmart.sources import files

_checkpoint_folder_lock = threading.Lock()
_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, lets several consumers share one
    computation, and gives the optimizer the actual size of the result. The files are deleted when
    the enclosing ``staging_scope`` exits, or on application exit if there is none.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder)
    if (staged_folders := _staged_in_scope.get()) is None:
        files.remove_at_exit(spark, folder)
    else:
        staged_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the named ``aggregates`` in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return staged_df, observation.get


def stage_if_shuffled(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` if the plan contains a shuffle, so that repeated reads do not rerun it."""
    return stage(rows) if has_shuffle(rows) else rows


def has_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan of ``rows`` contains a hash-partitioning shuffle."""
    return (
        "Exchange hashpartitioning"
        in rows._jdf.queryExecution().executedPlan().toString()
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running jobs do not accumulate files."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            files.remove(spark, folder)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    with _checkpoint_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder:
            return folder.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="tripmart-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        context.setCheckpointDir(temp_folder)
        return context.getCheckpointDir()
