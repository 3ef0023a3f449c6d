"""Split leagues that are too large for one task into units that can be replayed in parallel.

Each pool (a connected component of teams) is replayed whole, or in a few consecutive chunks if those fit in a
task. A larger pool is split by year and its components are recomputed, which separates divisions, for example.
Pools that are still too large are split recursively into shorter periods, down to part of a day.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.seasons import football_year
from touchline.operators.components import find_team_pools
from touchline.operators.ordered import number_rows_in_slices
from touchline.operators.skew import group_limit
from touchline.schemas import MATCH_ORDER
from touchline.sources.scratch import materialize

POOL_KEY = ["league", "pool"]
_MAX_CUTS = 8


def split_into_independent_steps(
    matches: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split clean matches into steps, yielding matches and the ``pool`` of each ``home_team`` to process.

    Within a step, each team belongs to at most one pool and every pool fits in one task. Each
    team's matches stay in chronological order across steps.
    """
    return _generate_steps(matches.withColumn("period", F.lit(0)), _with_year_periods)


def _generate_steps(
    matches: DataFrame, assign_periods: Callable[[DataFrame, int], DataFrame]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    limit = group_limit(matches.sparkSession)
    matches = materialize(matches, partition_by=["period"])
    team_pools = materialize(_assign_team_pools(matches))
    period_stats = team_pools.groupBy("period").agg(
        F.min("pool_size"), F.max("pool_size")
    )
    for period, min_pool_size, max_pool_size in sorted(period_stats.collect()):
        period_matches, period_pools = (
            df.filter(F.col("period") == period).drop("period")
            for df in (matches, team_pools)
        )
        if min_pool_size <= limit:
            yield period_matches, period_pools.filter(F.col("pool_size") <= limit).drop(
                "pool_size"
            )
        oversized_pools = period_pools.filter(F.col("pool_size") > limit)
        oversized_matches = period_matches.join(
            oversized_pools, ["league", "home_team"]
        )
        if max_pool_size > _MAX_CUTS * limit:
            yield from _generate_steps(
                assign_periods(oversized_matches, limit).drop("pool", "pool_size"),
                _with_shorter_periods,
            )
        elif max_pool_size > limit:
            chunks = materialize(
                _with_shorter_periods(oversized_matches, limit), partition_by=["period"]
            )
            for chunk_id in range(math.ceil(max_pool_size / limit)):
                yield chunks.filter(F.col("period") == chunk_id).select(
                    period_matches.columns
                ), oversized_pools.drop("pool_size")


def _assign_team_pools(matches: DataFrame) -> DataFrame:
    """Return each team's ``pool`` and that pool's match count per period, keyed by ``home_team``."""
    group_keys = ["league", "period"]
    team_pools = find_team_pools(matches, group_keys)
    pool_sizes = team_pools.groupBy(*group_keys, "pool").agg(
        F.sum("hosted").alias("pool_size")
    )
    return (
        team_pools.join(pool_sizes, [*group_keys, "pool"])
        .drop("hosted")
        .withColumnRenamed("team", "home_team")
    )


def _with_year_periods(matches: DataFrame, limit: int) -> DataFrame:
    return matches.withColumn("period", football_year(F.col("match_date")))


def _with_shorter_periods(matches: DataFrame, limit: int) -> DataFrame:
    pool_size = F.col("pool_size")
    n_periods = F.least(F.ceil(pool_size / limit), F.lit(_MAX_CUTS))
    return (
        number_rows_in_slices(
            matches, POOL_KEY, MATCH_ORDER, "position", matches.count()
        )
        .withColumn("period", F.floor((F.col("position") - 1) * n_periods / pool_size))
        .drop("position")
    )
