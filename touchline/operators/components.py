"""Connected components: which teams are linked by a chain of matches."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import transform_by_group_size
from touchline.sources.scratch import materialize


def find_team_pools(matches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each ``team`` per group with its ``pool`` (connected component) and home match count (``hosted``).

    A pool is identified by the name of one of its teams. A group with few enough edges is solved
    in one task; a larger one is first contracted with joins until it is small enough.
    """
    group_keys = list(group_keys)
    endpoints = {
        "team": F.least("home_team", "away_team"),
        "opponent": F.greatest("home_team", "away_team"),
    }
    home_count_aggs = [
        F.count_if(F.col("home_team") == F.col(endpoint)).alias(f"{endpoint}_hosted")
        for endpoint in endpoints
    ]
    edges = materialize(
        matches.withColumns(endpoints)
        .groupBy(*group_keys, *endpoints)
        .agg(*home_count_aggs)
    )
    sides = F.array(
        *(
            F.struct(
                F.col(endpoint).alias("team"),
                F.col(f"{endpoint}_hosted").alias("hosted"),
            )
            for endpoint in endpoints
        )
    )
    home_counts = (
        edges.select(*group_keys, F.inline(sides))
        .groupBy(*group_keys, "team")
        .agg(F.sum("hosted").alias("hosted"))
    )
    pools = _find_connected_components(
        edges.select(*group_keys, *endpoints), group_keys, depth=0
    )
    return materialize(pools.join(home_counts, [*group_keys, "team"]))


def _find_connected_components(
    edges: DataFrame, group_keys: list[str], depth: int
) -> DataFrame:
    return transform_by_group_size(
        edges,
        group_keys,
        ordinary=lambda df: _union_find(df, group_keys),
        oversized=lambda df: _contract_and_solve(df, group_keys, depth),
    )


def _union_find(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    def label_components(group: pa.Table) -> pa.Table:
        parents: dict[str, str] = {}

        def find_root(team: str) -> str:
            while (parent := parents.setdefault(team, team)) != team:
                parents[team] = parents[parent]
                team = parent
            return team

        for team, opponent in zip(
            group["team"].to_numpy(), group["opponent"].to_numpy()
        ):
            parents[find_root(team)] = find_root(opponent)
        teams = list(parents)
        key_columns = {
            name: pa.repeat(group[name][0], len(teams)) for name in group_keys
        }
        return pa.table(
            {**key_columns, "team": teams, "pool": [find_root(team) for team in teams]}
        )

    schema = edges.withColumnRenamed("opponent", "pool").schema
    return edges.groupBy(group_keys).applyInArrow(label_components, schema)


def _contract_and_solve(
    edges: DataFrame, group_keys: list[str], depth: int
) -> DataFrame:
    """Map each team to the lowest-hash vertex among itself and its neighbours, then recurse on the contracted graph.

    This is the randomised contraction of Bögeholz, Brand and Todor (ICDE 2020): each pass removes a
    constant fraction of the teams on average, so even a long chain needs only O(log n) passes.
    """
    endpoints = ("team", "opponent")
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("lot"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in endpoints
    ]
    representatives = materialize(
        edges.select(
            *group_keys,
            F.least(*hashed_endpoints).alias("drawn"),
            F.explode(F.array(*endpoints)).alias("member"),
        )
        .groupBy(*group_keys, F.col("member").alias("team"))
        .agg(F.min("drawn")["name"].alias("leader"))
    )
    opponent_representatives = representatives.withColumnsRenamed(
        {"team": "opponent", "leader": "rival"}
    )
    contracted_edges = (
        edges.join(representatives, [*group_keys, "team"])
        .join(opponent_representatives, [*group_keys, "opponent"])
        .filter(F.col("leader") != F.col("rival"))
        .select(*group_keys, F.least("leader", "rival"), F.greatest("leader", "rival"))
        .toDF(*group_keys, *endpoints)
    )
    pools = _find_connected_components(
        materialize(contracted_edges.distinct()), group_keys, depth + 1
    ).withColumnRenamed("team", "leader")
    return representatives.join(pools, [*group_keys, "leader"], "left").select(
        *group_keys, "team", F.coalesce("pool", "leader").alias("pool")
    )
