"""Vectorized Elo updates within one task, processed in waves: batches of matches in which no team plays twice.

Each wave takes a few array operations across all its matches and rules. Every rating goes through the same
arithmetic in the same order as it would if the matches were processed sequentially.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_teams(matches: pa.RecordBatch) -> tuple[list[tuple[str, str]], np.ndarray]:
    """Return the distinct ``(league, team)`` keys and the home and away teams' indices into them."""
    leagues = matches["league"].dictionary_encode(null_encoding="encode")
    team_names = pa.concat_arrays(
        [matches["home_team"], matches["away_team"]]
    ).dictionary_encode(null_encoding="encode")
    codes = (
        np.tile(leagues.indices.to_numpy().astype(np.int64), 2) << 32
        | team_names.indices.to_numpy()
    )
    unique_codes, team_indices = np.unique(codes, return_inverse=True)
    keys = leagues.dictionary.take(unique_codes >> 32), team_names.dictionary.take(
        unique_codes & 0xFFFFFFFF
    )
    return list(zip(*(key.to_pylist() for key in keys))), team_indices.reshape(
        2, len(matches)
    )


def split(team_indices: np.ndarray, n_teams: int) -> list[np.ndarray]:
    """Return the match indices of each wave. A match goes one wave after either team's most recent match."""
    last_wave, wave_ids = [0] * n_teams, []
    for home, away in zip(*team_indices.tolist()):
        last_wave[home] = last_wave[away] = wave_id = (
            max(last_wave[home], last_wave[away]) + 1
        )
        wave_ids.append(wave_id)
    waves = np.array(wave_ids, np.int64)
    return np.split(np.argsort(waves, kind="stable"), np.bincount(waves).cumsum()[1:-1])


def compute_ratings(
    team_state: np.ndarray,
    team_indices: np.ndarray,
    scores: np.ndarray,
    rules: np.ndarray,
    elo_scale: float,
) -> list[np.ndarray]:
    """Return both teams' match counts and, for each rule, their pre-match ratings and the rating change.

    ``team_state`` holds each team's match count and one rating per rule, and is updated in place. ``rules`` holds
    the K-factors and home advantages, indexed by match and rule.
    """
    matches_played, ratings, (k_factors, advantages) = (
        team_state[:, 0],
        team_state[:, 1:],
        rules,
    )
    match_counts = np.empty(team_indices.shape, np.int64)
    outputs = np.empty((3, *k_factors.shape))
    for wave in split(team_indices, len(team_state)):
        teams = team_indices[:, wave]
        matches_played[teams] = match_counts[:, wave] = matches_played[teams] + 1
        home_elos, away_elos = ratings[teams]
        # Unlike ``power``, ``float_power`` gives bit-identical results on CPUs with and without wide SIMD units.
        odds_against = np.float_power(
            10.0, (away_elos - home_elos - advantages[wave]) / elo_scale
        )
        change = k_factors[wave] * (scores[wave, None] - 1 / (1 + odds_against))
        outputs[:, wave] = home_elos, away_elos, change
        ratings[teams] = home_elos + change, away_elos - change
    return [
        *match_counts,
        *(
            column
            for rule_outputs in np.ascontiguousarray(outputs.transpose(2, 0, 1))
            for column in rule_outputs
        ),
    ]
