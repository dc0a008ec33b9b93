"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions in a thread pool and return their results in input order.

    Actions inherit the caller's job group and scratch scope. All finish before the first exception is raised.
    """
    # Wrap each action separately, since threads sharing a wrapper would also share their job properties.
    wrapped = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, action) for action in wrapped]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` concurrently to a few items, such as tables, and return the results keyed by item."""
    results = run_concurrently(spark, *(partial(action, item) for item in items))
    return dict(zip(items, results))
