"""Tests that compare query output on small synthetic inputs with hand-calculated results."""

from datetime import date

import pytest

from tests.support.rows import (
    make_fixture,
    write_input_file,
    match,
    make_message,
    make_stint,
)
from touchline.plans import outcomes, players, reports, streams, teams

# For two unrated teams, the expected home score is 1 / (1 + 10 ** -0.15) and a home win gains 20 * (1 - EXPECTED).
EXPECTED, WIN = 0.58549868, 8.2900264


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        for name, rows in tables.items():
            write_input_file(tmp_path, name, rows)

        def sort_rows(rows):
            return sorted(
                map(tuple, rows),
                key=lambda row: [str(v) for v in row if not isinstance(v, float)],
            )

        actual = sort_rows(query(spark, str(tmp_path)).collect())
        approx_rows = [
            [pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row]
            for row in sort_rows(expected)
        ]
        assert list(map(list, actual)) == approx_rows

    return assert_query_result


def test_top_goalscorers(check):
    def make_scorer(
        stint_id, player, goals, goals_p90, full_matches=10.0, league="North"
    ):
        stats = {
            "performance_gls": goals,
            "per_90_minutes_gls": goals_p90,
            "playing_time_90s": full_matches,
        }
        return make_stint(stint_id, player, league=league, performance_ast=1, **stats)

    nan = float("nan")
    rows = [
        make_scorer(5, "Al", 7, 0.125),
        make_scorer(4, "Al", 7, nan),
        make_scorer(1, None, None, None),
    ]
    rows += [
        make_scorer(2, "Bo", 30, 3.0, 9.9),
        make_scorer(3, "Cy", 30, 3.0, nan),
        make_scorer(6, "Di", 30, 3.0, None),
    ]
    rows += [
        make_scorer(100 + goals, "Ed", goals, 1.0, league="South")
        for goals in range(11)
    ]
    expected = [
        (4, "North", 1, "Al", "Ash", "2425", 7, 1, None),
        (5, "North", 2, "Al", "Ash", "2425", 7, 1, 0.13),
        (1, "North", 3, None, "Ash", "2425", None, 1, None),
        *(
            (111 - rank, "South", rank, "Ed", "Ash", "2425", 11 - rank, 1, 1.0)
            for rank in range(1, 11)
        ),
    ]
    check(reports.top_goalscorers, expected, player_stints=rows)


def test_ratings_vs_points(check):
    rows = [
        match(1),
        match(1),
        match(2, "Birch", "Fir", "D", day=None),
        match(3, "Birch", "Ash", "X"),
    ]
    rows.append(match(4, "Cedar", "Dale", "A", season="2425"))
    expected = [("North", "Ash", 2, 1508.3, 6), ("North", "Birch", 3, 1491.7, 1)]
    check(reports.ratings_vs_points, expected, match_results=rows)


def test_season_points(check):
    rows = [
        match(1),
        match(2, None, "Cedar", "A", day=None),
        *[match(3, "Birch", "Dale", "D")] * 2,
    ]
    rows += [match(4, "Elm", "Dale", "h"), match(5, ftr=None)]
    standings = [
        ("Ash", 1, 3, 1),
        ("Cedar", 1, 3, 1),
        ("Birch", 3, 2, 3),
        ("Dale", 3, 2, 3),
        ("Elm", 1, 0, 5),
    ]
    check(
        reports.season_points,
        [("North", "2526", *row) for row in standings],
        match_results=rows,
    )


def test_home_advantage_by_season(check):
    rows = [
        match(match_id, ftr=code)
        for match_id, code in enumerate(["H", *"DDD", *"A" * 10, "H ", "", None])
    ]
    rows += [
        match(int(season), season=season)
        for season in ("1920", "2021", "2122", "2223", "2324", "2425")
    ]
    expected = [
        ("North", season, 1, 100.0, 0.0, 0.0)
        for season in ("2021", "2122", "2223", "2324", "2425")
    ]
    check(
        reports.home_advantage_by_season,
        [*expected, ("North", "2526", 16, 6.3, 18.8, 62.5)],
        match_results=rows,
    )


def test_team_ratings(check):
    rows = [
        match(1, "ash", "Birch"),
        match(2, "Cedar", "Dale", fthg=None),
        match(3, "Elm", "Fir", "D", ftag=2),
    ]
    expected = [
        ("North", "Cedar", 1, 1508.3, 3.0, None, 1.0),
        ("North", "ash", 2, 1508.3, 3.0, 2.0, 1.0),
        ("North", "Fir", 3, 1501.7, 1.0, 2.0, 2.0),
        ("North", "Elm", 4, 1498.3, 1.0, 2.0, 2.0),
        ("North", "Birch", 5, 1491.7, 0.0, 1.0, 2.0),
        ("North", "Dale", 6, 1491.7, 0.0, 1.0, None),
    ]
    check(
        teams.team_ratings,
        expected,
        match_results=[*rows, rows[0], match(4, "Oak", "Oak")],
    )


FIXTURE_INPUTS = {
    "match_results": [
        match(1, hst=None),
        match(2, "Elm", "Fir", "X"),
        match(3, ftr=None, league="South"),
    ],
    "upcoming_fixtures": [
        make_fixture(1, "Ash", "Birch"),
        make_fixture(2, "ash", "Ash"),
        make_fixture(3, "Ash", None, "South"),
    ],
}


def test_player_season_totals(check):
    rows = [
        make_stint(3, "Al", minutes=100, team=None, pos="DF", age=24, league="South"),
        make_stint(
            1, "Al", minutes=None, pos=None, playing_time_mp=2, performance_pk=1
        ),
        make_stint(
            2, "Al", minutes=30, team="Elm", pos="MF", age=None, performance_ast=4
        ),
        make_stint(
            4, "al", minutes=None, team=None, pos=None, age=None, performance_gls=None
        ),
        make_stint(5, None),
    ]
    expected = [
        ("2425", "Al", 3, 130, 2, 0, 15, 4, 1, 25, "MF", "Elm"),
        ("2425", "al", 1, *[0] * 6, None, None, None),
    ]
    check(players.player_season_totals, expected, player_stints=rows)


def test_player_season_pairs(check):
    stats = {
        "playing_time_mp": 8,
        "playing_time_starts": 6,
        "performance_ast": 2,
        "performance_pk": 1,
    }
    rows = [
        make_stint(1, "Al", "9899", pos="MF,FW", age=None, **stats),
        make_stint(2, "Al", "9900", 450, team="Elm"),
    ]
    rows += [
        make_stint(3, "Al", "9899b"),
        make_stint(4, "Bo", "2223"),
        make_stint(5, "Bo", "2324", 449),
        make_stint(6, "Bo", "2425"),
    ]
    expected = [
        (
            "9899",
            "Al",
            "9900",
            "Ash",
            "MF,FW",
            0.7,
            0.5,
            0.2,
            0.4,
            900,
            0.75,
            None,
            0,
            1,
            0,
            1.0,
        )
    ]
    check(players.player_season_pairs, expected, player_stints=rows)


def test_returning_players(check):
    rows = [
        make_stint(1, "Al", minutes=225),
        make_stint(2, "Al", minutes=225, league="South"),
        make_stint(3, "Al", "2526", 450),
    ]
    rows += [
        make_stint(4, "Bo"),
        make_stint(5, "Bo", "2526", None),
        make_stint(6, "Cy"),
        make_stint(7, "Di", minutes=449),
    ]
    check(
        players.returning_players,
        [("2425", "North", 2, 0, 1, 1), ("2425", "South", 1, 1, 0, 0)],
        player_stints=rows,
    )


# Ash hosts Birch. The first match has no form features; before the last three, the points are 6-0, 6-3 and 6-6.
SERIES = [
    match(day, ftr=code, day=day, season="2425" if day < 2 else "2526")
    for day, code in enumerate("HHAAD")
]


def test_class_baseline(check):
    south_rows = [
        match(10 + day, ftr=code, day=day, season="2425", league="South")
        for day, code in enumerate("AHD")
    ]
    expected = [
        ("North", "all", 4, 1, 1, 2, "A", 0.5),
        ("North", "test", 3, 0, 1, 2, "A", 2 / 3),
    ]
    check(
        outcomes.class_baseline,
        [*expected, ("South", "all", 2, 1, 1, 0, "D", 0.5)],
        match_results=SERIES + south_rows,
    )


def test_rule_baseline_report(check):
    # At 7-7 on form points the rule predicts H, and at 4-10 it predicts A. Birch wins both matches.
    rows = [*SERIES, match(5, ftr="A", day=5), match(6, ftr="A", day=6)]
    expected = [
        ("better_form", "A", 4, 1, 1, 1.0, 0.25, 0.4, 0.2, False, True),
        ("better_form", "D", 1, 0, 0, 0.0, 0.0, 0.0, 0.2, False, True),
        ("better_form", "H", 0, 4, 0, 0.0, 0.0, 0.0, 0.2, False, True),
        ("always_home", "A", 4, 0, 0, 0.0, 0.0, 0.0, 0.0, False, False),
        ("always_home", "D", 1, 0, 0, 0.0, 0.0, 0.0, 0.0, False, False),
        ("always_home", "H", 0, 5, 0, 0.0, 0.0, 0.0, 0.0, False, False),
    ]
    check(outcomes.rule_baseline_report, expected, match_results=rows)


def test_elo_calibration(check):
    # In the rematch, Ash leads by 76.58 Elo points including home advantage.
    rows = [match(1), match(2, "Cedar", "Dale", "D"), match(3, ftr="A", day=1)]
    expected = [
        ("2526", 5, 2, EXPECTED, 0.75, 0.5, 0.5, 0.0),
        ("2526", 6, 1, 0.608457, 0.0, 0.0, 0.0, 1.0),
    ]
    check(teams.elo_calibration, expected, match_results=rows)


def test_rating_points_agreement(check):
    # Ratings change by 8.29 and 11.71 for the same three points, so r is 20 / sqrt(2 * (8.29 ** 2 + 11.71 ** 2)).
    rows = [
        match(1),
        match(2, "Cedar", "Dale", "A"),
        match(3, ftr="D", league="South"),
        match(4, league="West"),
    ]
    expected = [
        ("North", "2526", 4, 0.985693, "Dale", "Ash", False),
        ("South", "2526", 2, None, "Birch", "Ash", False),
        ("West", "2526", 2, 1.0, "Ash", "Ash", True),
    ]
    check(teams.rating_points_agreement, expected, match_results=rows)


def test_stream_standings(check):
    def make_result(*args, **kwargs):
        return match(*args, season="2627", **kwargs)

    feed = [
        make_message(9, make_result(1, "Ash", "Oak", "A")),
        *[make_message(1, make_result(1), hour=1)] * 2,
        make_message(2, match(2)),
    ]
    feed += [
        make_message(3, make_result(3, "Cedar", "Birch", fthg=None)),
        make_message(4, make_result(4, "Birch", "Dale", "D")),
    ]
    feed += [
        make_message(5, make_result(5, "Elm", "Fir")),
        make_message(6, make_result(5, "Elm", "Fir", None)),
    ]
    expected = [
        ("North", "Ash", 1, 1, 0, 0, 2, 1, 3, 1),
        ("North", "Cedar", 1, 1, 0, 0, 0, 1, 3, 1),
        ("North", "Birch", 3, 0, 1, 2, 4, 3, 1, 3),
        ("North", "Dale", 1, 0, 1, 0, 1, 2, 1, 3),
    ]
    check(streams.stream_standings, expected, result_feed=feed)


def test_stream_feed_audit(check):
    # Hour 0 is the start of Monday 3 August 2026, which is day 366.
    feed = [
        *[make_message(1, match(1, day=359))] * 2,
        make_message(2, match(1, ftr="X", day=358)),
    ]
    feed += [
        make_message(3, match(2, day=None), hour=167),
        make_message(4, match(3, day=365), hour=168),
    ]
    expected = [
        ("North", date(2026, 8, 3), 4, 3, 1, 1),
        ("North", date(2026, 8, 10), 1, 1, 1, 1),
    ]
    check(streams.stream_feed_audit, expected, result_feed=feed)
