"""Tests for physical plan properties that determine job performance on a cluster."""

import re

import pytest

from tests.support.spark import physical_plan, override_conf
from touchline.operators import form, ratings
from touchline.operators.features import build_match_features
from touchline.operators.fixtures import build_fixture_features
from touchline.operators.players import build_season_pairs
from touchline.plans import players, reports, teams
from touchline.sources.tables import read_table


def test_training_table_uses_one_scan_one_shuffle_and_no_join(spark, data_dir):
    plan = physical_plan(
        build_match_features(read_table(spark, data_dir, "match_results"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "home_shots" not in plan


def test_season_pairs_use_one_scan_with_season_filter_pushdown(spark, data_dir):
    filtered_df = players.player_season_features(spark, data_dir).filter(
        "season IN ('2324', '2425')"
    )
    plan = physical_plan(build_season_pairs(filtered_df))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)
    assert "In(season, [2324,2425])" in plan


def test_report_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(season,2526)" in physical_plan(
        reports.best_home_attacks(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [reports.all_time_table, reports.top_goalscorers, teams.current_form]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        players.returning_players,
        reports.season_points,
        reports.catalog_sql_query,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_single_partition(
    spark, data_dir, query
):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(query(spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_hot_league_triggers_aqe_skew_join_when_broadcast_is_disabled(spark, data_dir):
    matches_df = read_table(spark, data_dir, "match_results")
    league_expr = "if(id % 3 = 0, 'Hot', string(id)) AS league"
    fixtures_df = spark.range(30_000).selectExpr(
        "id AS fixture_id", league_expr, "string(id) AS home_team", "'B' AS away_team"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with override_conf(spark, skew_join_conf):
        joined_df = build_fixture_features(
            fixtures_df,
            ratings.team_state(matches_df),
            form.compute_league_average_form(matches_df),
        )
        assert len(joined_df.collect()) == 30_000
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[league#\d+\],", physical_plan(joined_df)
        )
