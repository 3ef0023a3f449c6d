"""Run all Monte Carlo trials for a group of teams within one task, so that only aggregates are returned.

The input must include all ``sides`` of each team (one row per fixture), each with its fixture's ``seed``.
"""

import sys
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_PLACES = 5
_P1, _P2, _P3, _P5 = np.uint64(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]
)


class TrialPoints:
    """Simulated ``points`` for a group of ``teams``, with one row per team and one column per trial."""

    def __init__(self, sides: pa.Table, n_trials: int):
        self.teams, self._owners = np.unique(
            sides["team_no"].to_numpy(), return_inverse=True
        )
        self._numbers = _rotate_left(np.arange(n_trials, dtype=np.uint64) * _P1)
        seeds = _rotate_left(sides["seed"].to_numpy().view(np.uint64) + _P5 + 4)
        self._sides = list(
            zip(
                seeds, *(sides[name].to_numpy() for name in ("sign", "p_win", "p_draw"))
            )
        )
        self.points = np.zeros((len(self.teams), n_trials), np.int32)
        self._played = [None] * len(seeds)
        earned_points = sides["earned"].to_pylist()
        for seed, side_indices in groupby(
            np.argsort(seeds).tolist(), seeds.__getitem__
        ):
            hashes = _hashed(self._numbers, seed)
            for side_idx in side_indices:
                wins, unbeaten = _sample_results(hashes, *self._sides[side_idx][1:])
                self.points[self._owners[side_idx]] += 2 * wins.view(
                    np.int8
                ) + unbeaten.view(np.int8)
                if earned_points[side_idx]:
                    self.points[self._owners[side_idx]] += earned_points[side_idx]
                self._played[side_idx] = _count_results(wins, unbeaten)

    def top_points(self) -> np.ndarray:
        """Return the ``TOP_PLACES`` highest point totals of each trial, in ascending order."""
        return np.sort(self.points, axis=0)[-TOP_PLACES:]

    def finishes(self, thresholds: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks, by team and trial, for finishing first and in the top five.

        If ``thresholds`` is empty, the teams are treated as a complete league.
        """
        if thresholds.num_rows:
            first_threshold, top_five_threshold = (
                thresholds[name][0].values.to_numpy() for name in ("first", "top_five")
            )
        else:
            first_threshold, top_five_threshold = self.top_points()[[-1, 0]]
        return self.points >= first_threshold, self.points >= top_five_threshold

    def results_by_finish(self, thresholds: pa.Table) -> list[list[int]]:
        """Count each side's wins, draws and losses over all trials, its team's first-place trials and its top-five trials."""
        first_masks, top_five_masks = self.finishes(thresholds)
        top_five_trials = [
            (self._numbers[is_top_five], is_first[is_top_five])
            for is_first, is_top_five in zip(first_masks, top_five_masks)
        ]
        counts = []
        for team_idx, (seed, *sampling_params), overall_counts in zip(
            self._owners, self._sides, self._played
        ):
            numbers, is_first = top_five_trials[team_idx]
            wins, unbeaten = _sample_results(_hashed(numbers, seed), *sampling_params)
            first_place_counts = _count_results(
                wins & is_first, unbeaten & is_first, np.count_nonzero(is_first)
            )
            counts.append(
                [*overall_counts, *first_place_counts, *_count_results(wins, unbeaten)]
            )
        return counts


def _rotate_left(values: np.ndarray) -> np.ndarray:
    return values << 23 | values >> 41


def _hashed(numbers: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Return the seeded XXH64 hash of each trial number. Both sides of a fixture get the same hashes."""
    hashes = numbers ^ seed
    hashes *= _P2
    hashes += _P3
    for shift, prime in ((33, _P2), (29, _P3)):
        hashes ^= hashes >> shift
        hashes *= prime
    hashes ^= hashes >> 32
    return hashes.view(np.int64).astype(float)


def _sample_results(
    hashes: np.ndarray, sign: int, p_win: float, p_draw: float
) -> tuple[np.ndarray, ...]:
    """Return boolean masks of the trials in which a side wins, and in which it wins or draws."""
    uniform_samples = hashes * (2.0**-64 * sign)
    uniform_samples += 0.5
    return uniform_samples < p_win, uniform_samples < p_win + p_draw


def _count_results(
    wins: np.ndarray, unbeaten: np.ndarray, n_trials: int | None = None
) -> tuple[int, int, int]:
    n_wins = np.count_nonzero(wins)
    n_unbeaten = np.count_nonzero(unbeaten)
    return (
        n_wins,
        n_unbeaten - n_wins,
        (len(wins) if n_trials is None else n_trials) - n_unbeaten,
    )
