"""Helpers that increase parallelism through concurrent actions and repartitioning."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanstrata.session import estimated_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8
_MIN_SPLIT_BYTES = 4 << 20


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool. Results preserve input order; exceptions propagate."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores, before expensive per-row work.

    A large table already has enough splits and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def before_fan_out(totals: DataFrame) -> DataFrame:
    """Repartition aggregated rows before a fan-out; Spark would otherwise size tasks by the pre-fan-out volume."""
    return totals.repartition(totals.sparkSession.sparkContext.defaultParallelism)
