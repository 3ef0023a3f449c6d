"""Tests that both teams in a simulated fixture share the same random samples."""

import pyarrow as pa

from touchline.models import trials


def test_fixture_is_sampled_once_for_both_teams(monkeypatch):
    seeds, original_hashed = [], trials._hashed

    def hashed_spy(numbers, seed):
        seeds.append(seed)
        return original_hashed(numbers, seed)

    monkeypatch.setattr(trials, "_hashed", hashed_spy)
    sides = {
        "team_no": [0, 2, 1, 3],
        "seed": [7, -9, 7, -9],
        "sign": [1, 1, -1, -1],
        "earned": [0, 0, 0, 10],
    }
    simulation = trials.TrialPoints(
        pa.table(sides | {"p_win": [0.5, 0.25, 0.25, 0.5], "p_draw": [0.25] * 4}), 1000
    )
    assert len(seeds) == 2
    assert set(zip(*simulation.points[:2].tolist())) == {(3, 0), (1, 1), (0, 3)}
    assert set(zip(*simulation.points[2:].tolist())) == {(3, 10), (1, 11), (0, 13)}
