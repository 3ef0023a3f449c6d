"""Row numbering, ranking and rolling aggregates over groups of any size.

A window function processes each group in a single task. Larger groups are range-partitioned into consecutive
slices, each with its own window, and only a row count or a few boundary rows carry over between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.skew import (
    transform_by_group_size,
    repartition_if_large,
    required_partitions,
)
from touchline.sources.scratch import materialize

SortOrder = Sequence[str | Column]


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "list_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit within each input partition before the shuffle, so this is safe for
    groups of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def cluster_by_keys(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort scanned rows so that, once written, filters on leading ``keys`` skip most files.

    The input partition ID is the last range key, so even identical rows can be spread across tasks. The
    partition count scales with the row count so that each task can sort its range in memory.
    """
    return _repartition_by_range(
        source_df, [*keys, F.spark_partition_id()], source_df.count()
    ).sortWithinPartitions(*keys)


def rank_by_score(
    rows: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a higher integer ``score_col``.

    The window runs over one row per distinct score, regardless of ties. ``rows`` is read twice.
    """
    offsets = _count_preceding_rows(rows, keys, score_col, F.desc(score_col))
    return rows.join(offsets, [*keys, score_col]).select(
        *rows.columns, (F.col("ahead") + 1).alias(output_col)
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, choosing the strategy by group size."""
    return transform_by_group_size(
        rows,
        keys,
        ordinary=lambda small_df: number_rows_in_window(
            small_df, keys, order, output_col
        ),
        oversized=lambda large_df: number_rows_in_slices(
            large_df, keys, order, output_col
        ),
    )


def number_rows_in_window(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Each group must fit in one task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number.cast("long"))


def number_rows_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    n_rows: int = 0,
) -> DataFrame:
    """Number the rows of groups of any size from 1. The number of slices scales with ``n_rows``."""
    sliced = _with_slice_id(rows, keys, order, n_rows)
    slice_key = [*keys, "slice"]
    return (
        number_rows_in_window(
            repartition_if_large(sliced, slice_key, n_rows),
            slice_key,
            order,
            output_col,
        )
        .join(_count_preceding_rows(sliced, keys, "slice", F.asc("slice")), slice_key)
        .select(*rows.columns, (F.col("ahead") + F.col(output_col)).alias(output_col))
    )


def rolling_agg_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over the ``span`` rows preceding each row. Each group must fit in one task."""
    trailing_window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-span, -1)
    return rows.withColumns(
        {name: agg.over(trailing_window) for name, agg in aggregates.items()}
    )


def rolling_agg_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Like ``rolling_agg_in_window`` for any group size: each slice is padded with the ``span`` preceding rows."""
    n_rows = rows.count()
    sliced = _with_slice_id(rows, keys, order, n_rows)
    slice_key = [*keys, "slice"]
    slice_tails = top_n_per_group(
        sliced, slice_key, [F.desc(name) for name in order], span
    )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    overlap_rows = (
        slice_tails.select(
            "slice",
            F.lag("slice").over(group_window).alias("previous_slice"),
            F.collect_list(F.struct(*rows.columns))
            .over(group_window.rowsBetween(-span, -1))
            .alias("previous_rows"),
        )
        .filter(F.col("slice") != F.col("previous_slice"))
        .select(F.inline("previous_rows"), "slice", F.lit(True).alias("is_copy"))
    )
    padded = sliced.withColumn("is_copy", F.lit(False)).unionByName(overlap_rows)
    return (
        rolling_agg_in_window(
            repartition_if_large(padded, slice_key, n_rows),
            slice_key,
            order,
            span,
            aggregates,
        )
        .filter(~F.col("is_copy"))
        .drop("slice", "is_copy")
    )


def _repartition_by_range(rows: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
    n_partitions = required_partitions(rows.sparkSession, n_rows)
    return (
        rows.repartitionByRange(n_partitions, *order)
        if n_partitions
        else rows.repartitionByRange(*order)
    )


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n_rows: int
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep slice IDs stable across reads.
    partitioned = _repartition_by_range(rows, [*keys, *order], n_rows)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _count_preceding_rows(
    rows: DataFrame, keys: Sequence[str], bucket_col: str, order: Column
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy(order)
    counts = rows.groupBy(*keys, bucket_col).count()
    return counts.select(
        *keys,
        bucket_col,
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("ahead")
    )
