"""Shared job helpers for writing independent tables concurrently and logging small reports."""

import logging
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deedbook.storage.scratch import checkpoint

Result = TypeVar("Result")

# The side output of every job that reads CSV extracts.
REJECTED_LINES = "rejected_lines"

MAX_CONCURRENT_TABLES = 8

log = logging.getLogger("deedbook.jobs")


def write_tables(
    spark: SparkSession,
    write: Callable[[str, DataFrame], Result],
    tables: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Result]:
    """Build and write tables concurrently, so that short stages do not leave the cluster idle."""

    @inheritable_thread_target(spark)
    def build_and_write(name: str) -> Result:
        result = write(name, tables[name]())
        log.info("wrote %s", name)
        return result

    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        return dict(zip(tables, pool.map(build_and_write, tables)))


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``compute`` across threads: the first caller runs it while the others block."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result


def log_report(title: str, report: DataFrame) -> DataFrame:
    """Checkpoint, log and return a fixed-size report, such as one row per borough."""
    checkpointed = checkpoint(report)
    for row in checkpointed.collect():
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )
    return checkpointed
