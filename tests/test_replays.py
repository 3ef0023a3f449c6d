"""Tests for computing ratings across multiple point-in-time views at once, using synthetic match versions."""

import random
from datetime import date, timedelta

import pytest

from touchline.operators import replays
from touchline.operators.elo import STANDARD_RULE
from touchline.sources.tables import create_small_df

VERSION_SCHEMA = (
    "league string, pool string, match_date date, match_id long, home_team string, away_team string, ftr string,"
    " first_day date, last_day date"
)


def date_at_offset(days):
    return date(2026, 8, 1) + timedelta(days=days)


def replay_ratings(versions, ratings, as_of, skipped_match_id):
    for *_, match_id, home, away, ftr, valid_from, valid_to in sorted(versions):
        if valid_from <= as_of <= (valid_to or as_of) and match_id != skipped_match_id:
            delta = 20 * (
                "ADH".index(ftr) / 2
                - 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 60) / 400))
            )
            ratings[home] += delta
            ratings[away] -= delta
    return ratings


@pytest.mark.parametrize("limit", [1000, 25], ids=["in one task", "step by step"])
def test_matches_are_replicated_once_per_batch_of_views(
    spark, limit_groups_to, monkeypatch, limit
):
    rng = random.Random(1)
    row_counts = []
    original_replay = replays._replay
    versions = [
        (
            "North",
            "A",
            date_at_offset(-rng.randrange(9)),
            n,
            *rng.sample("ABC", 2),
            rng.choice("HDA"),
            date_at_offset(n % 4),
            valid_to,
        )
        for n, valid_to in enumerate([None, None, None, date_at_offset(4)] * 10)
    ]
    views = [
        ("North", "A", n, n % 2, date_at_offset(n), 0 if n == 3 else None)
        for n in range(7)
    ]
    initial_elos = {"A": [1400.0, 1450.0], "B": [1600.0, 1550.0], "C": None}
    teams = [("North", "A", *team) for team in initial_elos.items()] + [
        ("North", "Idle", "Idle", [1.0, 2.0])
    ]
    monkeypatch.setattr(replays, "VIEWS_PER_PARTY", 4)
    monkeypatch.setattr(
        replays,
        "_replay",
        lambda df, *args: row_counts.append(df.count()) or original_replay(df, *args),
    )
    limit_groups_to(limit)
    actual_df = replays.replay_ratings_by_view(
        create_small_df(spark, versions, VERSION_SCHEMA),
        create_small_df(
            spark,
            [*views, ("North", "Idle", 0, 1, date_at_offset(0), None)],
            "league string, pool string, view int, earlier int, as_of date, skipped long",
        ),
        create_small_df(
            spark, teams, "league string, pool string, team string, elos array<double>"
        ),
        STANDARD_RULE,
    )
    expected = [
        replay_ratings(
            versions,
            {
                team: elos[parent_view] if elos else 1500
                for team, elos in initial_elos.items()
            },
            as_of,
            skipped_match_id,
        )
        for *_, parent_view, as_of, skipped_match_id in views
    ]
    expected_by_team = {
        team: pytest.approx([ratings[team] for ratings in expected], abs=1e-9)
        for team in initial_elos
    }
    assert dict(actual_df.select("team", "elos").collect()) == {
        **expected_by_team,
        "Idle": [2.0],
    }
    assert row_counts == [2 * len(versions)]
