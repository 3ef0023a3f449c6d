import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, records
from tests.support.rows import (
    make_fixture,
    make_input_df,
    write_input_file,
    match,
    make_two_seasons,
)
from touchline.jobs import features
from touchline.jobs.settings import FeatureSettings
from touchline.operators.features import prematch_state
from touchline.plans import outcomes
from touchline.sources.tables import create_small_df

RULES_SCHEMA = "league string, k_factor int, home_advantage int"
HISTORY = {
    league: make_two_seasons(seed, league=league)
    for seed, league in enumerate(["North", "South", "West"])
}
MATCHES = [row for league_matches in HISTORY.values() for row in league_matches]


@pytest.mark.parametrize("group_limit", [1_000_000, 70])
def test_per_league_elo_rules_apply_regardless_of_group_limit(
    spark, limit_groups_to, group_limit
):
    limit_groups_to(group_limit)
    rules_df = create_small_df(
        spark, [("North", 40, 0), ("South", None, 90), ("Absent", 1, 1)], RULES_SCHEMA
    )
    prematch_df = prematch_state(
        make_input_df(spark, "match_results", MATCHES), league_rules=rules_df
    )
    matches_with_rules = zip(HISTORY.values(), [(40, 0), (20, 90), (20, 60)])
    states = [
        state
        for matches, rule in matches_with_rules
        for state in brute_force.replay_matches(matches, *rule)[0]
    ]
    assert_same_rows(
        prematch_df,
        [
            {name: row[name] for name in ("match_id", "home_elo", "away_elo")}
            for row in states
        ],
    )


def test_tuned_predictions_match_brute_force(spark, tmp_path):
    fixtures = [
        make_fixture(1, "Ash", "Birch"),
        make_fixture(2, "New", "Ash", "South"),
        make_fixture(3, "Ash", "Birch", "Unknown"),
    ]
    write_input_file(tmp_path, "match_results", MATCHES)
    write_input_file(tmp_path, "upcoming_fixtures", fixtures)

    def sum_squared_errors(matches, rule):
        return sum(
            row["surprise"] ** 2
            for row in brute_force.replay_matches(matches, *rule)[0]
            if row["season"] != "2526"
        )

    param_grid = [
        (k_factor, advantage) for k_factor in (10, 20, 30) for advantage in (30, 60, 90)
    ]
    best_rules = {
        league: min(param_grid, key=lambda rule: sum_squared_errors(matches, rule))
        for league, matches in HISTORY.items()
    }
    assert len(set(best_rules.values())) > 1
    train_rows = [
        row
        for league, matches in HISTORY.items()
        for row in brute_force.training_rows(matches, *best_rules[league], 8)
    ]
    feature_rows = []
    for row in fixtures:
        rule = best_rules.get(row["league"], (20, 60))
        fixture_with_rule = dict(row, k_factor=rule[0], home_advantage=rule[1])
        feature_rows.append(
            brute_force.fixture_features(fixture_with_rule, MATCHES, *rule, 8)
        )
    expected = brute_force.score_rows(
        [row for row in train_rows if row["season"] == "2425"], feature_rows
    )
    actual_df = outcomes.retrain_with_tuned_settings(spark, str(tmp_path))
    assert_same_rows(
        actual_df,
        [{name: row[name] for name in actual_df.columns} for row in expected],
        1e-6,
    )


def test_fingerprint_changes_only_when_effective_settings_change(spark):
    default_rules_df = create_small_df(
        spark, [("North", 20, 60), ("South", None, 60)], RULES_SCHEMA
    )
    assert (
        FeatureSettings().stamp(default_rules_df)
        == FeatureSettings().stamp()
        != FeatureSettings(form_span=8).stamp()
    )
