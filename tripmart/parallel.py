"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order.

    Writing a small table uses only one core, so sequential writes would underutilize the cluster.
    All actions finish before the first failure is raised. They inherit the caller's job group,
    so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to ``items`` concurrently and return the results in input order."""
    return run_parallel(spark, *(partial(action, item) for item in items))


def parallel_map_by_name(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Apply ``action`` to ``names`` concurrently and return the results keyed by name."""
    return dict(zip(names, parallel_map(spark, action, names)))
