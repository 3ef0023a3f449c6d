"""Data skew handling: detect groups that are too large for one task and spread them across partitions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.touchline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000
SALTS_PER_PARTITION = 2
ROWS_PER_TASK = 125_000

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def required_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of shuffle partitions needed for ``n_rows``, or None if the session setting is enough."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return (
        n_partitions
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with ``n_rows`` to keep partition size bounded.

    Spark skips the shuffle if the rows are already partitioned with the same ``keys`` and ``n_rows``.
    """
    n_partitions = required_partitions(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition before an aggregation, window or join on ``keys`` if the session has too few shuffle partitions.

    The other side of a join adopts the same partitioning, unless this side is broadcast. Triggers a count if
    ``n_rows`` is omitted.
    """
    n_partitions = required_partitions(
        rows.sparkSession, rows.count() if n_rows is None else n_rows
    )
    return rows.repartition(n_partitions, *keys) if n_partitions else rows


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups within the size limit and oversized groups (None if there are none).

    Keys must not be null. Counting re-evaluates ``rows``, so pass a materialized table or a filter of one.
    """
    keys = list(keys)
    limit = group_limit(rows.sparkSession)
    if (rows.count() if n_rows is None else n_rows) <= limit:
        return rows, None
    oversized_keys = materialize(
        rows.groupBy(keys).count().filter(F.col("count") > limit).select(keys)
    )
    if oversized_keys.isEmpty():
        return rows, None
    # Broadcast: there is at most one key per ``limit`` rows, and a shuffle would send each oversized group to one task.
    oversized_keys = F.broadcast(oversized_keys)
    return rows.join(oversized_keys, keys, "left_anti"), rows.join(
        oversized_keys, keys, "left_semi"
    )


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Transform,
    oversized: Transform,
    n_rows: int | None = None,
) -> DataFrame:
    """Apply the cheaper ``ordinary`` to groups that fit in one task and ``oversized`` to the rest, then union them."""
    small_df, large_df = split_by_group_size(rows, keys, n_rows)
    result = ordinary(small_df)
    return result if large_df is None else result.unionByName(oversized(large_df))


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    limit: int | None = None,
    more_tasks: bool = False,
) -> DataFrame:
    """Inner- or left-join materialized ``rows`` with ``right_df``, salting hot keys to avoid skewed tasks.

    A key is hot if its row count exceeds both ``limit`` (by default the group limit) and half the average shuffle
    partition size. Its rows are salted by a hash of the ``spread_by`` columns, and its ``right_df`` rows are
    replicated for each salt. Only the hot keys are broadcast, and there are fewer than two per partition.

    Null keys never match and are not salted. Pass ``sizes`` with each key's ``count`` to skip the per-key count.
    With ``more_tasks``, the join's partition count scales with the number of rows.
    """
    spark = rows.sparkSession
    keys = list(keys)
    n_rows = rows.count()
    n_shuffle_rows = n_rows if more_tasks else 0
    n_partitions = required_partitions(spark, n_shuffle_rows) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = max(
        n_rows / (SALTS_PER_PARTITION * n_partitions), limit or group_limit(spark)
    )
    if n_rows <= rows_per_salt:
        return rows.join(
            repartition_if_large(right_df, keys, n_shuffle_rows), keys, how
        )
    # Make the salt column name longer than every existing name so that it cannot collide.
    salt_col = "salt".ljust(max(map(len, [*rows.columns, *right_df.columns])) + 1, "_")
    hot_key_counts = (rows.groupBy(keys).count() if sizes is None else sizes).filter(
        F.col("count") > rows_per_salt
    )
    hot_keys = materialize(
        hot_key_counts.select(
            *keys, F.ceil(F.col("count") / rows_per_salt).alias(salt_col)
        )
    )
    if hot_keys.isEmpty():
        return rows.join(
            repartition_if_large(right_df, keys, n_shuffle_rows), keys, how
        )
    hot_keys = F.broadcast(hot_keys)
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated_df = right_df.join(hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    if more_tasks:
        # Materialize so that Spark knows this side's size and does not shuffle ``rows`` before choosing a broadcast join.
        replicated_df = repartition_if_large(
            materialize(replicated_df), [*keys, salt_col], n_rows
        )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def shuffle_for_skew_join(summary: DataFrame) -> DataFrame:
    """Add a separate shuffle to a per-group ``summary``, which Spark needs to split skewed partitions in a join."""
    return summary.hint("rebalance")
