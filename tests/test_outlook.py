import random
from collections import Counter, defaultdict
from itertools import permutations, product
from math import prod

import pytest

from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import make_fixture, write_input_file, match, random_matches
from tests.support.spark import physical_plan
from touchline import cli
from touchline.models.outlook import fixture_stakes, season_outlook
from touchline.plans import outcomes
from touchline.plans.shared import build_store_with_logistic_model
from touchline.sources.tables import create_small_df

SCORED_SCHEMA = "league string, home_team string, away_team string, p_home double, p_draw double, p_away double"


def brute_force_outlook(fixtures):
    """Compute each team's expected points and finishing probabilities by enumerating all outcome combinations."""
    outlook = defaultdict(Counter)
    for scenario in product(range(3), repeat=len(fixtures)):
        probability, points = prod(
            row[3 + outcome] for row, outcome in zip(fixtures, scenario)
        ), defaultdict(int)
        for (league, home, away, *_), outcome in zip(fixtures, scenario):
            points[league, home] += (3, 1, 0)[outcome]
            points[league, away] += (0, 1, 3)[outcome]
        for team, team_points in points.items():
            n_ahead = sum(
                other_points > team_points for other_points in points.values()
            )
            outlook[team]["expected_points"] += probability * team_points
            outlook[team].update(
                p_first=probability * (n_ahead < 1),
                p_top_five=probability * (n_ahead < 5),
            )
    return outlook


def test_season_simulation_approximates_brute_force_and_is_independent_of_partitioning(
    spark, limit_groups_to
):
    rng, fixtures_by_league = random.Random(3), {}
    pairings = {
        "Ring": [*zip("ABCDEFG", "BCDEFGA"), "AD"],
        "Three": permutations("ABC", 2),
        "Two": ["AB"],
    }
    for league, pairs in pairings.items():
        thresholds = [(pair, sorted([rng.random(), rng.random()])) for pair in pairs]
        fixtures_by_league[league] = [
            (league, *pair, low, high - low, 1 - high)
            for pair, (low, high) in thresholds
        ]
    fixtures_by_league["Sure"] = [
        ("Sure", "A", "B", 1.0, 0.0, 0.0),
        ("Sure", "C", "D", 0.0, 0.0, 1.0),
    ]
    rows = [row for fixtures in fixtures_by_league.values() for row in fixtures]
    actual = index_by_key(
        season_outlook(create_small_df(spark, rows, SCORED_SCHEMA)), "league", "team"
    )
    expected = {
        team: metrics
        for fixtures in fixtures_by_league.values()
        for team, metrics in brute_force_outlook(fixtures).items()
    }
    assert actual.keys() == expected.keys()
    for team, metrics in expected.items():
        for name, value in metrics.items():
            assert actual[team][name] == pytest.approx(
                value, abs=1e-9 if name == "expected_points" else 0.02
            )
    assert [actual["Sure", team]["p_first"] for team in "ABCD"] == [1, 0, 0, 1]

    limit_groups_to(1000)
    assert_same_rows(
        season_outlook(
            create_small_df(spark, rows[::-1], SCORED_SCHEMA).repartition(5)
        ),
        list(actual.values()),
        0,
    )


def test_fixture_impact_approximates_conditional_probabilities_and_is_independent_of_partitioning(
    spark, limit_groups_to
):
    rows = [("Ring", *pair, 0.45, 0.25, 0.3) for pair in zip("ABCDEFG", "BCDEFGA")]
    actual = index_by_key(
        fixture_stakes(create_small_df(spark, rows, SCORED_SCHEMA)),
        "team",
        "opponent",
        "venue",
    )
    assert len(actual) == 2 * len(rows)
    for (i, (league, home, away, *_)), outcome in product(enumerate(rows), range(3)):
        conditioned_row = (
            league,
            home,
            away,
            *(float(outcome == candidate) for candidate in range(3)),
        )
        expected = brute_force_outlook([*rows[:i], conditioned_row, *rows[i + 1 :]])
        for key, team_outcome in (
            ((home, away, "home"), outcome),
            ((away, home, "away"), 2 - outcome),
        ):
            for place in ("first", "top_five"):
                probability = actual[key][
                    f"{place}_if_{('win', 'draw', 'loss')[team_outcome]}"
                ]
                assert probability == pytest.approx(
                    expected[league, key[0]][f"p_{place}"], abs=0.035
                )

    limit_groups_to(1000)
    assert_same_rows(
        fixture_stakes(
            create_small_df(spark, rows[::-1], SCORED_SCHEMA).repartition(5)
        ),
        list(actual.values()),
        0,
    )


def test_last_round_fixture_impact_matches_hand_computed_values(spark):
    last_round_df = create_small_df(
        spark,
        [("North", "A", "B", 0.5, 0.2, 0.3), ("North", "C", "D", 1.0, 0.0, 0.0)],
        SCORED_SCHEMA,
    )
    standings_rows = [
        ("North", team, points) for team, points in zip("ABCDE", (10, 11, 0, 0, 12))
    ]
    standings_df = create_small_df(
        spark, standings_rows, "league string, team string, points long"
    )
    impact_df = fixture_stakes(last_round_df, trials=333, standings=standings_df)
    actual_df = impact_df.select(
        "team", "first_if_win", "first_if_draw", "first_if_loss", "first_swing"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("A", 1, 0, 0, 1),
        ("B", 1, 1, 0, 1),
        ("C", 0, None, None, None),
        ("D", None, None, 0, None),
    ]


def test_excluded_fixtures_are_counted_by_reason(spark, tmp_path):
    teams = ["Ash", "Birch", "Cedar"]
    history = random_matches(1, 40, teams, range(30), season="2425") + random_matches(
        2, 20, teams, range(40, 60), 100
    )
    write_input_file(
        tmp_path, "match_results", [*history, match(500, "Blank", "Void", hst=None)]
    )
    pairings = (
        [("Ash", "Birch")] * 3
        + [(None, "Ash")] * 2
        + [("New", "Ash"), ("Ash", "Ash"), ("Blank", "Cedar")]
    )
    write_input_file(
        tmp_path,
        "upcoming_fixtures",
        [make_fixture(i, *pair) for i, pair in enumerate(pairings)],
    )
    store = build_store_with_logistic_model(spark, str(tmp_path))
    assert cli.main(["outlook", "--input", str(tmp_path), "--output", store.root]) == 0
    outlook_df = store.read("season_outlook")
    assert dict(outlook_df.select("team", "n_fixtures").collect()) == {
        "Ash": 2,
        "Birch": 1,
        "New": 1,
    }
    excluded_counts = {
        row["reason"]: row["n_fixtures"] for row in store.noted("fixtures left out")
    }
    assert excluded_counts == {"repeated": 2, "bad_teams": 3, "missing_features": 1}

    assert cli.main(["stakes", "--input", str(tmp_path), "--output", store.root]) == 0
    assert sorted(row.team for row in store.read("fixture_stakes").collect()) == [
        "Ash",
        "Ash",
        "Birch",
        "New",
    ]


def test_outlook_is_empty_without_trained_model(spark, tmp_path):
    write_input_file(tmp_path, "match_results", [match(1), match(2, day=1)])
    write_input_file(tmp_path, "upcoming_fixtures", [make_fixture(1, "Ash", "Birch")])
    assert outcomes.season_outlook(spark, str(tmp_path)).collect() == []


def test_fixture_impact_shuffles_rows_without_exploding_trials(spark):
    rows = [("Ring", *pair, 0.45, 0.25, 0.3) for pair in zip("ABCDEFG", "BCDEFGA")]
    plan = physical_plan(fixture_stakes(create_small_df(spark, rows, SCORED_SCHEMA)))
    assert (plan.count("Generate"), plan.count("Exchange")) == (0, 2)


def test_simulated_outcome_is_determined_by_hash_of_fixture_and_trial(spark):
    fixture_df = create_small_df(
        spark, [("Two", "A", "B", 0.45, 0.25, 0.3)], SCORED_SCHEMA
    )
    uniform_expr = "xxhash64(xxhash64(league, home_team, away_team, 42), int(id)) * pow(2, -64) + 0.5"
    n_unbeaten = (
        fixture_df.crossJoin(spark.range(3000))
        .filter(f"{uniform_expr} < p_home + p_draw")
        .count()
    )
    assert (
        index_by_key(season_outlook(fixture_df, trials=3000), "team")["A"]["p_first"]
        == n_unbeaten / 3000
    )
