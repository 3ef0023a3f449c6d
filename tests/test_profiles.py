from collections import defaultdict

import pytest

from tests.support import odd_rows
from tests.support.compare import index_by_key, records
from tests.support.rows import make_input_df, read_input_rows
from touchline.operators import profiles
from touchline.plans import players


def assert_quantiles(row, values):
    assert row["max_value"] == pytest.approx(max(values))
    for name, fraction in profiles.QUANTILES.items():
        n_below = sum(value < row[name] - 1e-9 for value in values)
        n_at_or_below = sum(value <= row[name] + 1e-9 for value in values)
        assert n_below < n_at_or_below
        assert n_below <= (fraction + 0.002) * len(values) + 1
        assert n_at_or_below >= (fraction - 0.002) * len(values) - 1


def test_player_rate_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    rates_by_group = defaultdict(list)
    for row in records(players.player_season_features(spark, data_dir)):
        position = (row["pos"] or "")[:2]
        rates_by_group[
            row["season"], position if position in ("FW", "MF", "DF") else "other"
        ].append(row["ga_p90"])
    actual = index_by_key(
        players.approx_player_rate_quantiles(spark, data_dir), "season", "pos_group"
    )
    assert {key: row["n_players"] for key, row in actual.items()} == {
        k: len(v) for k, v in rates_by_group.items()
    }
    for key, values in rates_by_group.items():
        assert_quantiles(actual[key], values)


def test_coverage_estimates_distinct_teams_and_players(spark, data_dir):
    matches = read_input_rows(data_dir, "match_results") + odd_rows.MATCHES
    stints = read_input_rows(data_dir, "player_stints") + odd_rows.STINTS
    coverage_df = profiles.summarize_season_coverage(
        make_input_df(spark, "match_results", matches),
        make_input_df(spark, "player_stints", stints),
    )
    actual = index_by_key(coverage_df, "season")
    assert actual.keys() == {"all", *(row["season"] for row in matches + stints)}
    for season, row in actual.items():
        season_matches, season_stints = (
            [r for r in rows if season in ("all", r["season"])]
            for rows in (matches, stints)
        )
        teams = {
            (r["league"], r[team_col])
            for r in season_matches
            for team_col in ("home_team", "away_team")
            if r[team_col] is not None
        }
        assert (row["n_match_rows"], row["n_player_rows"]) == (
            len(season_matches),
            len(season_stints),
        )
        assert row["approx_teams"] == pytest.approx(len(teams), rel=0.02)
        assert row["approx_players"] == pytest.approx(
            len({r["player"] for r in season_stints} - {None}), rel=0.02
        )


def test_coverage_of_empty_input_returns_zero_totals(spark):
    coverage_df = profiles.summarize_season_coverage(
        make_input_df(spark, "match_results", []),
        make_input_df(spark, "player_stints", []),
    )
    assert coverage_df.collect() == [("total", "all", 0, 0, 0, 0)]
