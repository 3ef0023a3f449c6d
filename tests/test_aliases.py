"""Test team alias resolution within a match history. All names and typos are synthetic."""

import random
from dataclasses import replace

import pytest
from tests.support.compare import assert_same_rows, run_named_query
from tests.support.rows import make_fixture, write_input_file, match, random_matches
from touchline.plans import teams

CLUBS = ["Ash Town", "Birch United", "Café Rovers", "Dale Athletic"]


def make_match_history(match_counts):
    """Build the given number of home matches per team name, all against one opponent with a dissimilar name."""
    home_teams = [name for name, count in match_counts.items() for _ in range(count)]
    return [
        match(match_id, home_team, "Visitors")
        for match_id, home_team in enumerate(home_teams)
    ]


def with_typos(rows):
    """Return a copy of the matches with the home team misspelled in a few of them."""
    typo_fns = [str.upper, "{} ".format, lambda name: name[1:], "{}s".format] * 2
    typo_fn_by_id = dict(
        zip(
            random.Random(1).sample(
                sorted({row["match_id"] for row in rows}), len(typo_fns)
            ),
            typo_fns,
        )
    )
    return [
        row | {"home_team": typo_fn_by_id.get(row["match_id"], str)(row["home_team"])}
        for row in rows
    ]


def test_merged_ratings_match_ratings_without_typos(spark, tmp_path):
    rows = random_matches(1, 200, CLUBS, range(90))
    write_input_file(tmp_path / "right", "match_results", rows)
    write_input_file(tmp_path / "mistyped", "match_results", with_typos(rows))
    merged = (
        teams.merged_team_ratings(spark, str(tmp_path / "mistyped"))
        .toArrow()
        .to_pylist()
    )
    expected = run_named_query(tmp_path / "right", "elo_current")
    assert_same_rows(
        merged,
        [
            {column: row[column] for column in ("team", "elo", "n_matches")}
            for row in expected
        ],
    )
    assert sum(row["n_matches_change"] for row in merged) > 0
