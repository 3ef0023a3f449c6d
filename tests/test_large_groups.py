"""Groups too large for a single task use a separate code path, which must produce identical rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_same_rows, records
from tests.support.rows import make_input_df, match, random_matches
from tests.support.spark import disable_partition_coalescing
from touchline.operators import cleaning, elo, features, form, ordered, periods, ratings
from touchline.operators.components import find_team_pools
from touchline.sources.tables import create_small_df


def make_league_pyramid():
    """Return matches for three divisions that swap teams between two years, plus a league that fits in one task."""
    divisions_by_start_day = {
        0: ["ABCD", "EFGH", "IJKL"],
        365: ["ABCE", "DFGI", "HJKM"],
    }
    rows = random_matches(0, 20, list("ABC"), range(500), league="Small")
    for start_day, divisions in divisions_by_start_day.items():
        for teams in divisions:
            rows += random_matches(
                len(rows), 25, list(teams), range(start_day, start_day + 20), len(rows)
            )
    return rows


@pytest.mark.parametrize(
    ("limit", "cuts"),
    [(40, 8), (30, 2)],
    ids=["in a few parts", "by year and shorter periods"],
)
def test_oversized_league_replays_in_bounded_pools_with_identical_results(
    spark, limit_groups_to, monkeypatch, limit, cuts
):
    monkeypatch.setattr(periods, "_MAX_CUTS", cuts)
    # One team's matches on a single day exceed the group size limit, so that year has to be split.
    hot_team_rows = [
        match(1000 + i, "A", f"Guest {i % 7}", "HDA"[i % 3], day=9) for i in range(45)
    ]
    rows = make_league_pyramid() + hot_team_rows + [hot_team_rows[0]] * 200
    matches_df = make_input_df(spark, "match_results", rows)
    single_task_rows = records(features.build_match_features(matches_df))

    pool_sizes, original_replay = [], elo._replay

    def replay_spy(pending_df, group_cols, *args, **kwargs):
        pool_sizes.extend(
            Counter(
                pending_df.filter("record IS NULL").select(*group_cols).collect()
            ).values()
        )
        return original_replay(pending_df, group_cols, *args, **kwargs)

    monkeypatch.setattr(elo, "_replay", replay_spy)
    limit_groups_to(limit)
    distributed_df = features.build_match_features(matches_df)
    assert_same_rows(distributed_df, single_task_rows, tolerance=0)
    assert_same_rows(distributed_df, brute_force.features(rows, distributed_df.columns))
    assert max(pool_sizes) <= limit
    assert sum(pool_sizes) == len(brute_force.clean_sorted_matches(rows))


@pytest.mark.parametrize(
    "operator",
    [
        cleaning.number_clean_matches,
        ratings.grid_search_rules,
        ratings.find_rating_pools,
    ],
)
def test_operator_output_is_independent_of_group_limit(
    spark, limit_groups_to, operator
):
    matches_df = make_input_df(spark, "match_results", make_league_pyramid())
    expected = records(operator(matches_df))
    limit_groups_to(40)
    assert_same_rows(operator(matches_df), expected, tolerance=1e-12)


def test_oversized_league_without_valid_matches_has_no_ratings(spark, limit_groups_to):
    limit_groups_to(3)
    rows = [match(1, day=None)] * 5 + [match(2, league="South")]
    assert_same_rows(
        ratings.compute_current_ratings(make_input_df(spark, "match_results", rows)),
        brute_force.ratings(rows),
    )


def test_rolling_form_spans_partitions_smaller_than_window(spark, limit_groups_to):
    rows = [
        match(i, "Placeholder", f"Club {i % 9}", "HDA"[i % 3], i // 4, fthg=i)
        for i in range(26)
    ]
    matches_df = make_input_df(spark, "match_results", rows)
    expected = records(form.compute_rolling_form(matches_df))
    limit_groups_to(10)
    with disable_partition_coalescing(spark):
        assert_same_rows(form.compute_rolling_form(matches_df), expected, tolerance=0)


def test_row_numbers_are_contiguous_across_partitions(spark, limit_groups_to):
    df = spark.range(300).withColumn("key", F.least(F.col("id") % 10, F.lit(2)))
    order_by = [(F.col("id") % 7).desc(), "id"]
    expected_df = ordered.number_rows_in_window(df, ["key"], order_by, "position")
    limit_groups_to(50)
    with disable_partition_coalescing(spark):
        assert_same_rows(
            ordered.number_rows(df, ["key"], order_by, "position"), expected_df
        )


@pytest.mark.parametrize("limit", [1000, 25])
def test_finds_connected_components_in_chains_stars_and_pairs(
    spark, limit_groups_to, limit
):
    teams = [f"T{i}" for i in random.Random(5).sample(range(200), 200)]
    edges = [
        *zip(teams[:120], teams[1:121]),
        *((teams[130], team) for team in teams[131:170]),
    ]
    edges += zip(teams[170::2], teams[171::2])
    schema = "league string, home_team string, away_team string"
    matches_df = create_small_df(
        spark, [("North", *edge) for edge in edges] + [("South", "T1", "T2")], schema
    )
    limit_groups_to(limit)
    teams_by_pool = defaultdict(set)
    for row in (
        find_team_pools(matches_df, ["league"]).filter("league = 'North'").collect()
    ):
        teams_by_pool[row["pool"]].add(row["team"])
    assert set(map(frozenset, teams_by_pool.values())) == brute_force.connected_pools(
        edges
    )
