import pytest
from hypothesis import given, settings, strategies

from tests.support import brute_force, odd_rows
from tests.support.compare import assert_same_rows, index_by_key, records
from tests.support.rows import make_input_df, match, random_matches
from tests.support.spark import override_conf as spark_settings
from touchline.jobs.features import build_features
from touchline.operators import features, ratings
from touchline.operators.elo import EloRule

WORKED_EXAMPLE = [
    match(0, "Ash", "Birch", "H", 0, fthg=2, ftag=0, hst=5, ast=2),
    match(1, "Cedar", "Dale", "D", 0, fthg=1, ftag=1, hst=3, ast=3),
    match(2, "Birch", "Cedar", "A", 7, fthg=0, ftag=1, hst=None, ast=4),
    match(3, "Dale", "Ash", "D", 7, fthg=2, ftag=2, hst=6, ast=5),
    match(4, "Ash", "Cedar", "H", 371, fthg=3, ftag=1, hst=7, ast=2),
    match(5, "Birch", "Dale", "A", 371, fthg=0, ftag=2, hst=1, ast=4),
]


def test_features_and_ratings_match_worked_example(spark, store):
    matches_df = make_input_df(
        spark, "match_results", [*WORKED_EXAMPLE, WORKED_EXAMPLE[0], match(6, day=None)]
    )
    features_by_id = index_by_key(build_features(store, matches_df), "match_id")
    assert sorted(features_by_id) == [2, 3, 4, 5]
    assert list(features_by_id[5].values())[6:-1] == pytest.approx(
        [1480.1844, 1500.1844, -20, 0, 1.5, 2, 4.5, 0, 1.5, 1.5, 4.5, 4, 1], abs=1e-4
    )
    assert dict(
        ratings.compute_current_ratings(matches_df).select("team", "elo").collect()
    ) == pytest.approx(
        {"Ash": 1518.1056, "Dale": 1511.3307, "Cedar": 1501.5255, "Birch": 1469.0382},
        abs=1e-4,
    )
    assert_same_rows(
        store.noted("cleaning"),
        [{"n_raw": 8, "n_repeats": 1, "n_bad_date": 1, "n_clean": 6}],
    )
    assert store.noted("labels") == [
        {"n_rows": 4, "A": 2, "D": 1, "H": 1, "majority_share": 0.5}
    ]


def test_elo_rule_and_form_window_are_configurable(spark):
    matches_df = make_input_df(spark, "match_results", WORKED_EXAMPLE)
    features_by_id = index_by_key(
        features.build_match_features(
            matches_df, EloRule(k_factor=32, home_advantage=0), span=1
        ),
        "match_id",
    )
    assert (features_by_id[3]["home_elo"], features_by_id[3]["away_elo"]) == (
        1500,
        1516,
    )
    # With span=1, the next form window for Birch and Cedar holds only match 2, which has a null shot count.
    assert sorted(features_by_id) == [2, 3]


def test_ratings_carry_across_arrow_batches_but_not_across_leagues(spark):
    rows = odd_rows.MATCHES + random_matches(
        2, 40, odd_rows.TEAM_NAMES, range(9), 1000, league="South"
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        features_df = features.build_match_features(
            make_input_df(spark, "match_results", rows)
        )
        assert_same_rows(features_df, brute_force.features(rows, features_df.columns))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(seed=strategies.integers(0, 10_000), position=strategies.integers(5, 20))
def test_result_affects_only_later_matches_and_rating_changes_are_zero_sum(
    spark, seed, position
):
    rows = brute_force.clean_sorted_matches(
        random_matches(seed, 40, list("ABCDE"), range(8))
    )
    modified_rows = [
        {**row, "league": "South", "match_id": row["match_id"] + 100} for row in rows
    ]
    modified_rows[position].update(
        ftr="A" if rows[position]["ftr"] == "H" else "H", fthg=9, hst=19
    )
    matches_df = make_input_df(spark, "match_results", rows + modified_rows)
    state_by_id = index_by_key(features.prematch_state(matches_df), "match_id")

    def get_prematch_features(row):
        return [
            value
            for name, value in state_by_id[row["match_id"]].items()
            if "_form_" in name or "_elo" in name
        ]

    unchanged = [
        get_prematch_features(old) == get_prematch_features(new)
        for old, new in zip(rows, modified_rows)
    ]
    assert all(unchanged[: position + 1])
    assert not all(unchanged)
    mean_elo_df = (
        ratings.compute_current_ratings(matches_df).groupBy("league").avg("elo")
    )
    assert dict(mean_elo_df.collect()) == pytest.approx({"North": 1500, "South": 1500})


def test_grid_search_evaluates_every_elo_rule(spark):
    tuning_rows = random_matches(3, 150, list("ABCDEF"), range(-300, -1), season="2425")
    rows = (
        tuning_rows
        + random_matches(4, 30, list("ABCDEF"), range(90), 500)
        + [match(999, league="New")]
    )
    trials = records(
        ratings.grid_search_rules(make_input_df(spark, "match_results", rows))
    )
    assert len(trials) == 18
    for trial in trials:
        states, _ = brute_force.replay_matches(
            rows, trial["k_factor"], trial["home_advantage"]
        )
        for split, season in (("tune", "2425"), ("test", "2526")):
            split_states = [
                s
                for s in states
                if (s["league"], s["season"]) == (trial["league"], season)
            ]
            mse = (
                sum(state["surprise"] ** 2 for state in split_states)
                / len(split_states)
                if split_states
                else None
            )
            assert (trial[f"n_{split}"], trial[f"{split}_error"]) == (
                len(split_states),
                pytest.approx(mse),
            )
    best_by_league = index_by_key(
        [trial for trial in trials if trial["is_best"]], "league"
    )
    assert best_by_league["North"]["tune_error"] == min(
        trial["tune_error"] for trial in trials if trial["n_tune"]
    )
    assert (
        best_by_league["New"]["k_factor"],
        best_by_league["New"]["home_advantage"],
    ) == (20, 60)
