"""Submit per-table Spark jobs concurrently from a thread pool on the driver.

Only the driver can submit jobs and access the catalog, so table names are streamed to it one
partition at a time. Table data never leaves the executors.
"""

from __future__ import annotations

import itertools
import queue
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeferry.scratch import new_scratch_path
from lakeferry.sources import hadoop
from lakeferry.sources.datasets import create_local_df

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8
BATCH_SIZE = 1_000
BATCH_SECONDS = 60.0


def validate_concurrency(concurrency: int) -> int:
    """Validate ``concurrency`` and return the worker count, treating 0 as a single worker."""
    if concurrency < 0:
        raise ValueError(f"concurrency must be 0 or more, not {concurrency}")
    return max(concurrency, 1)


def format_error(error: Exception) -> str:
    """Format ``error`` as a non-empty log message."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip() or type(error).__name__


def _create_thread_pool(spark: SparkSession, num_workers: int) -> ThreadPoolExecutor:
    """Create a thread pool that inherits the caller's job group and tags.

    Each thread uses its own fair scheduler pool.
    """

    def set_scheduler_pool() -> None:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )

    # Wrap once per thread: each wrapper copies the caller's properties, which must not be shared.
    initializers = [
        inheritable_thread_target(spark)(set_scheduler_pool) for _ in range(num_workers)
    ]
    return ThreadPoolExecutor(
        num_workers, "lakeferry", initializer=lambda: initializers.pop()()
    )


def map_in_batches(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int,
    batch_size: int = BATCH_SIZE,
    batch_seconds: float = BATCH_SECONDS,
    prefetch: int = 0,
) -> Iterator[list[Result]]:
    """Apply ``func`` to every item and yield the results in batches, in order of completion.

    Items are consumed lazily as threads become available. A batch is yielded once it is full or
    ``batch_seconds`` old, so a caller that persists each one loses little work if interrupted.

    For short tasks, up to ``prefetch`` extra items can be queued to keep the threads busy while
    the caller persists a batch. Items still queued at shutdown are cancelled.
    """
    num_workers = validate_concurrency(concurrency)
    items = iter(items)
    pool = _create_thread_pool(spark, num_workers)
    completed = queue.SimpleQueue()
    try:
        in_flight, batch, deadline = 0, [], time.monotonic() + batch_seconds
        while True:
            for item in itertools.islice(items, num_workers + prefetch - in_flight):
                pool.submit(func, item).add_done_callback(completed.put)
                in_flight += 1
            if batch and (
                not in_flight
                or len(batch) >= batch_size
                or time.monotonic() >= deadline
            ):
                yield batch
                batch, deadline = [], time.monotonic() + batch_seconds
            if not in_flight:
                return
            timeout = max(deadline - time.monotonic(), 0) if batch else None
            try:
                future = completed.get(timeout=timeout)
            except queue.Empty:
                continue
            batch.append(future.result())
            in_flight -= 1
    finally:
        pool.shutdown(cancel_futures=True)


def store_results(
    spark: SparkSession,
    func: Callable[[Item], dict],
    items: Iterable[Item],
    schema: str,
    concurrency: int,
) -> DataFrame:
    """Apply ``func`` to each item, append the rows to a scratch table in batches, and return it."""
    scratch_path = new_scratch_path(spark, "results")
    hadoop.make_folder(spark, scratch_path)
    for batch in map_in_batches(spark, func, items, concurrency):
        create_local_df(spark, batch, schema).coalesce(1).write.mode("append").parquet(
            scratch_path
        )
    return spark.read.schema(schema).parquet(scratch_path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps concurrently and return their results in argument order."""
    indices = range(len(steps))
    batches = map_in_batches(
        spark, lambda index: (index, steps[index]()), indices, len(steps)
    )
    results = dict(itertools.chain.from_iterable(batches))
    return [results[index] for index in indices]
