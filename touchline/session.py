"""SparkSession setup and scoped configuration for these jobs."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
ROWS_PER_SPLIT = 1_000_000
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a large league, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so they run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Rows sent to Python are small, so the row limit bounds an Arrow batch and byte size checks are unnecessary.
    BATCH_BYTES_SETTING: str(2**31 - 1),
    # Stages and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_open_blocks, _blocks_lock = Counter(), Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from the launcher."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("touchline").config(map=settings).getOrCreate()


def disable_arrow_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, including in externally created sessions.

    Spark otherwise recomputes every column's size after each row. An explicitly configured limit is preserved.
    """
    return _default_conf(
        spark, BATCH_BYTES_SETTING, SESSION_SETTINGS[BATCH_BYTES_SETTING]
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when an action ends instead of waiting for garbage collection."""
    return _default_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def limit_rows_per_split(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily set the minimum number of input splits for a table of ``n_rows``, regardless of compression ratio.

    Spark sizes splits by their bytes on disk, but a task that feeds a wide shuffle holds its split's rows in memory.
    """
    n_splits = max(
        math.ceil(n_rows / ROWS_PER_SPLIT), spark.sparkContext.defaultParallelism
    )
    return _default_conf(spark, MIN_SPLITS_SETTING, str(n_splits))


@contextmanager
def _default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config key the session has not set itself, and unset it when the last overlapping context exits."""
    with _blocks_lock:
        if (
            is_managed := _open_blocks[spark, key] > 0
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _open_blocks[spark, key] += 1
    try:
        yield
    finally:
        with _blocks_lock:
            if is_managed:
                _open_blocks[spark, key] -= 1
                if not _open_blocks[spark, key]:
                    del _open_blocks[spark, key]
                    spark.conf.unset(key)
