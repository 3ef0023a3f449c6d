"""Tests for the bookmaker odds and expected goals (xG) studies. All odds, players and stats are synthetic."""

import math
import random
from statistics import fmean

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, records, run_named_query
from tests.support.rows import (
    make_input_df,
    write_input_file,
    make_player_file,
    make_season_file,
)
from touchline.jobs import studies
from touchline.models import market
from touchline.operators.players import PLAYER_FEATURES
from touchline.plans import outcomes, players


def season(file_id, season_code, odds, league="North"):
    """Build a season file of 60 results, cycling through ``odds``. Omit the odds columns if it is empty."""
    rng = random.Random(file_id)
    lines = [
        "Date,HomeTeam,AwayTeam,FTR,FTHG,FTAG,HST,AST"
        + ",OddsH,OddsD,OddsA" * bool(odds)
    ]
    for i in range(60):
        match_date = f"{i % 28 + 1}/{i // 28 + 8}/{season_code[:2]}"
        teams = rng.sample(["Ash", "Elm", "Fir", "Oak"], 2)
        fields = [
            match_date,
            *teams,
            rng.choice("HHDA"),
            *rng.choices("0123", k=4),
            *odds[i % (len(odds) or 1) :][:1],
        ]
        lines.append(",".join(fields))
    return make_season_file(file_id, "\n".join(lines), season_code, league=league)


def test_implied_probabilities_remove_margin_from_valid_odds_with_custom_headers(spark):
    lines = [
        "FTR,Away,Tie,Home,Home",
        "H,4,4.0,1.6,9",
        "H,4,4,1",
        "H,4,4,",
        "H,4,4,2e0",
        "H,4,-4,2",
        "H,4, 4,2",
    ]
    files_df = make_input_df(
        spark,
        "season_files",
        [make_season_file(1, "\n".join(lines)), make_season_file(2, "FTR\nH")],
    )
    (row,) = market.compute_implied_probabilities(
        files_df, ["Home", "Tie", "Away"]
    ).collect()
    assert (row.line_no, row.margin, tuple(row.market)) == (
        2,
        0.125,
        pytest.approx((5 / 9, 2 / 9, 2 / 9)),
    )


def test_projections_with_and_without_xg_match_closed_form_ridge(spark, store):
    rng = random.Random(5)
    pairs = {"2324": [], "2425": []}
    lines = [
        "player,season,age,pos,Playing Time,Performance,Expected",
        ",,,,Min,Gls,xG",
    ]
    for i in range(30):
        goals = {code: rng.randint(0, 12) for code in ("2324", "2425", "2526")}
        for code, next_code in zip(goals, [*list(goals)[1:], None]):
            xg = "n/a" if i < 4 else rng.randint(0, 99) / 10
            # The second stint has no xG, so its minutes count toward every per-90 rate except xG.
            lines += [
                f"P{i},{code},{20 + i},FW,900,{goals[code]},{xg}",
                f"P{i},{code},,,450,0,",
            ]
            if next_code and i >= 4:
                rates = dict.fromkeys(["ga_p90", "g_p90", "npg_p90"], goals[code] / 15)
                player_fields = dict(
                    player=f"P{i}",
                    age=20 + i,
                    xg_p90=xg / 10,
                    next_ga_p90=goals[next_code] / 15,
                )
                pairs[code].append(
                    dict.fromkeys(PLAYER_FEATURES, 0) | rates | player_fields
                )
    expected = [
        {name: row[name] for name in ("player", "ga_p90", "xg_p90", "next_ga_p90")}
        for row in pairs["2425"]
    ]
    for name, features in {
        "without_xg": PLAYER_FEATURES,
        "with_xg": [*PLAYER_FEATURES, "xg_p90"],
    }.items():
        for row, predicted in zip(
            expected,
            brute_force.predict_ridge(*pairs.values(), features, "next_ga_p90"),
        ):
            row[f"predicted_{name}"] = float(predicted)

    files_df = make_input_df(
        spark, "player_files", [make_player_file(1, "\n".join(lines))]
    )
    assert_same_rows(studies.study_expected_goals(store, files_df), expected, 1e-8)
    prediction_cols = {
        "persistence": "ga_p90",
        "without_xg": "predicted_without_xg",
        "with_xg": "predicted_with_xg",
    }
    maes = {
        name: fmean(abs(row[col] - row["next_ga_p90"]) for row in expected)
        for name, col in prediction_cols.items()
    }
    assert_same_rows(store.noted("mean absolute errors"), [maes])
    coverage = [dict(season=code, n_used=26, n_without_xg=4) for code in pairs]
    assert_same_rows(store.noted("pairs with expected goals"), coverage)


def test_studies_return_no_rows_without_training_data(spark, tmp_path):
    write_input_file(tmp_path, "season_files", [season(2, "2526", ["2,3,4"])])
    write_input_file(tmp_path, "player_files", [make_player_file(1, None)])
    assert records(outcomes.bookmaker_benchmark(spark, str(tmp_path))) == []
    assert records(players.expected_goals_study(spark, str(tmp_path))) == []
