"""Spark configuration for the CLI session, and temporary settings for individual steps."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# When cleaning dozens of columns, whole-stage codegen emits a method too large for the JVM to JIT-compile,
# which runs several times slower. Matching the JVM's limit makes Spark fall back to smaller methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Let adaptive query execution (AQE) split skewed join partitions even if that requires an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Delete shuffle files once a result is written. Otherwise Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    **SKEW_JOIN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SPLITS_PER_CORE = 4

_lock = threading.Lock()
_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to `spark-submit`."""
    builder = SparkSession.builder.appName("loanstrata")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is exact for stored tables and overestimates otherwise."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session with its current settings, isolated from later changes to the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for at least a few input splits per core, so expensive rows do not cause a straggler task."""
    return {
        "spark.sql.files.minPartitionNum": str(
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted, and unset when the last context using them exits.
    """
    with _lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _ref_counts[id(spark), key]:
                spark.conf.set(key, settings[key])
            _ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[id(spark), key] -= 1
                if not _ref_counts[id(spark), key]:
                    del _ref_counts[id(spark), key]
                    spark.conf.unset(key)
