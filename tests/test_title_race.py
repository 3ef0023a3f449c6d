import random
from collections import Counter, defaultdict
from itertools import product
from math import prod

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.rows import (
    make_fixture,
    write_input_file,
    match,
    make_message,
    make_two_seasons,
)
from touchline import cli
from touchline.models.outlook import season_outlook
from touchline.plans import outcomes
from touchline.plans.shared import unique_database_name
from touchline.sources.tables import create_small_df

SCORED_SCHEMA = "league string, home_team string, away_team string, p_home double, p_draw double, p_away double"
STANDINGS_SCHEMA = (
    "league string, team string, points long, n_open long, max_points long"
)


def enumerate_scenarios(current_points, fixtures):
    """Yield the probability, team points and team ranks for every combination of one league's fixture results."""
    for scenario in product(range(3), repeat=len(fixtures)):
        points = Counter(current_points)
        for (_, home, away, *_), outcome in zip(fixtures, scenario):
            points.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
        ranks = {
            team: 1 + sum(other > team_points for other in points.values())
            for team, team_points in points.items()
        }
        yield prod(
            row[3 + outcome] for row, outcome in zip(fixtures, scenario)
        ), points, ranks


def assert_near_enumeration(actual, current_points, fixtures):
    expected = defaultdict(Counter)
    for prob, points, ranks in enumerate_scenarios(current_points, fixtures):
        for team, rank in ranks.items():
            assert actual[team]["best_rank"] <= rank <= actual[team]["worst_rank"]
            expected[team].update(
                expected_points=prob * points[team],
                p_first=prob * (rank == 1),
                p_top_five=prob * (rank <= 5),
            )
    assert actual.keys() == expected.keys()
    for team, metrics in expected.items():
        for name, value in metrics.items():
            assert actual[team][name] == pytest.approx(
                value, abs=1e-5 if name == "expected_points" else 0.02
            )


def test_outlook_applies_corrections_and_annulments_in_query_and_after_update(
    spark, store, tmp_path
):
    results = [
        (900, "Ash", "Birch", "H"),
        (900, "Ash", "Birch", "A"),
        (901, "Cedar", "Dale", "H"),
    ]
    results += [(901, "Cedar", "Dale", None), (902, "Dale", "Ash", "D")]
    feed = [
        make_message(hour, match(*result, 370, season="2627"), hour)
        for hour, result in enumerate(results)
    ]
    pairings = [
        ("Cedar", "Dale"),
        ("New", "Birch"),
        ("Ash", "Birch"),
        ("New", "Birch"),
        (None, "Ash"),
    ]
    history = make_two_seasons(0)
    fixtures = [
        make_fixture(fixture_id, *pair) for fixture_id, pair in enumerate(pairings)
    ]
    for name, rows in {
        "match_results": history,
        "upcoming_fixtures": fixtures,
        "result_feed": feed * 2,
    }.items():
        write_input_file(tmp_path, name, rows)

    merged = brute_force.upsert_messages(history, feed)
    feature_rows = [brute_force.fixture_features(row, merged) for row in fixtures[:2]]
    column_names = [column.split()[0] for column in SCORED_SCHEMA.split(",")]
    scored = brute_force.score_rows(brute_force.training_rows(merged), feature_rows)
    open_fixtures = [[row[name] for name in column_names] for row in scored]
    actual = index_by_key(outcomes.running_season_outlook(spark, str(tmp_path)), "team")
    assert_near_enumeration(actual, {"Ash": 1, "Birch": 3, "Dale": 1}, open_fixtures)

    path_args = ["--input", str(tmp_path), "--output", store.root]
    assert cli.main(["outlook", "--running", *path_args]) == 1
    assert cli.main(["update", "--database", unique_database_name(), *path_args]) == 0
    assert cli.main(["outlook", "--running", *path_args]) == 0
    assert_same_rows(store.read("running_season_outlook"), list(actual.values()), 1e-3)
    excluded_counts = {
        row["reason"]: row["n_fixtures"]
        for row in store.noted("open fixtures left out")
    }
    assert excluded_counts == {"repeated": 1, "bad_teams": 1}


def test_outlook_without_model_has_rank_bounds_and_null_probabilities(spark, tmp_path):
    write_input_file(tmp_path, "match_results", [])
    write_input_file(
        tmp_path, "result_feed", [make_message(1, match(1, season="2627"))]
    )
    write_input_file(tmp_path, "upcoming_fixtures", [make_fixture(1, "Birch", "Ash")])
    actual_df = outcomes.running_season_outlook(spark, str(tmp_path)).select(
        "team", "worst_rank", "n_scored", "p_first"
    )
    assert sorted(actual_df.collect()) == [("Ash", 1, 0, None), ("Birch", 2, 0, None)]
