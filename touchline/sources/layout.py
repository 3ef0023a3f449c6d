"""Parquet layouts and pushdown filters for data skipping in key lookups."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
_ROWS_PER_PAGE = 500


class TableLayout(NamedTuple):
    """A table's partition columns (``folders``), sort columns (``order``) and Bloom filter columns (``filters``)."""

    folders: Sequence[str] = ()
    order: Sequence[str] = ()
    filters: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet. Sorted files use small pages so that page statistics can skip more data."""
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.filters
        }
        if self.order:
            df = df.sortWithinPartitions(*self.folders, *self.order)
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        df.write.options(**options).partitionBy(*self.folders).parquet(path)


def pushdown_filter(
    keys_df: DataFrame, keys: Sequence[str], lower_bound_cols: Sequence[str] = ()
) -> Column:
    """Build a Parquet pushdown predicate that matches at least the rows whose keys are in ``keys_df``.

    For ``lower_bound_cols``, it matches the requested value and all greater ones. Up to ``MAX_RANGES`` keys are
    matched exactly. Larger sets are covered by that many ranges, so an outlier key does not widen the other ranges.
    """
    distinct_keys_df = keys_df.groupBy(*keys).agg(
        F.count("*"), *(F.min(name).alias(name) for name in lower_bound_cols)
    )
    key_rows = distinct_keys_df.select(*keys, *lower_bound_cols).take(MAX_RANGES + 1)
    ranges = [(row, row) for row in key_rows]
    if len(ranges) > MAX_RANGES:
        bounds = [
            F.struct(
                *(agg_func(name).alias(name) for name in (*keys, *lower_bound_cols))
            )
            for agg_func in (F.min, F.max)
        ]
        partitioned_df = distinct_keys_df.repartitionByRange(
            MAX_RANGES, *keys
        ).withColumn("slice", F.spark_partition_id())
        ranges = partitioned_df.groupBy("slice").agg(*bounds).drop("slice").collect()
    predicate = F.lit(False)
    for low, high in ranges:
        in_range = F.lit(True)
        for name in keys:
            min_value, max_value = low[name], high[name]
            in_range &= (
                F.col(name) == min_value
                if min_value == max_value
                else F.col(name).between(min_value, max_value)
            )
        for name in lower_bound_cols:
            in_range &= F.col(name) >= low[name]
        predicate |= in_range
    return predicate


def lookup_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on ``keys``, using predicate pushdown to skip irrelevant pages."""
    return df.filter(pushdown_filter(keys_df, keys)).join(
        keys_df.select(*keys), list(keys), "left_semi"
    )
