"""Helpers for running NumPy code on executors and running independent Spark jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def register_pickle_by_value() -> None:
    """Register this package to be pickled by value with task functions, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["cardloom"])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Call ``mapInArrow`` with a function from this package, pickling it by value."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


@contextmanager
def short_rows(spark: SparkSession) -> Iterator[None]:
    """Size Arrow batches by row count only for this thread's jobs, unless the session sets a byte limit.

    To enforce a byte limit, Spark measures every column after every row, which doubles the cost of Arrow transfer.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Run ``jobs`` in threads to overlap query planning with execution, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
