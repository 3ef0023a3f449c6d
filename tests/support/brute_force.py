"""Unoptimized plain-Python reference implementations of the jobs."""

from statistics import fmean

import numpy as np

STATS = ("gf", "ga", "sot_for", "sot_against", "pts")
VENUES = ("home", "away")
FEATURES = (
    "home_elo",
    "away_elo",
    "elo_diff",
    *(f"{venue}_form_{stat}" for venue in VENUES for stat in STATS),
)


def clean_sorted_matches(matches):
    valid_by_id = {
        row["match_id"]: row
        for row in matches
        if row["match_date"]
        and row["ftr"] in ("H", "D", "A")
        and len({row["home_team"], row["away_team"]} - {None}) == 2
    }
    return sorted(
        valid_by_id.values(), key=lambda row: (row["match_date"], row["match_id"])
    )


def upsert_messages(matches, messages):
    sorted_messages = sorted(
        messages, key=lambda row: (row["sent_at"], row["message_id"])
    )
    return list({row["match_id"]: row for row in [*matches, *sorted_messages]}.values())


def form(games, window_size=5):
    values_by_stat = {
        stat: [game[stat] for game in games[-window_size:] if game[stat] is not None]
        for stat in STATS
    }
    return {
        f"form_{stat}": fmean(values) if values else None
        for stat, values in values_by_stat.items()
    }


def replay_matches(matches, k_factor=20, home_advantage=60, window_size=5):
    """Return each valid match with its pre-match state, and each team's game history."""
    games_by_team, states = {}, []
    for row in clean_sorted_matches(matches):
        home_games, away_games = (
            games_by_team.setdefault((row["league"], row[s]), [])
            for s in ("home_team", "away_team")
        )
        state = dict(row)
        for venue, games in (("home", home_games), ("away", away_games)):
            state[f"{venue}_elo"] = games[-1]["elo"] if games else 1500.0
            state.update(
                {
                    f"{venue}_{name}": value
                    for name, value in form(games, window_size).items()
                }
            )
        state["elo_diff"] = state["home_elo"] - state["away_elo"]
        odds = 10 ** ((state["elo_diff"] + home_advantage) / 400)
        outcome = "ADH".index(row["ftr"])
        state["surprise"] = outcome / 2 - odds / (1 + odds)
        elo_delta = k_factor * state["surprise"]
        match_date = row["match_date"]
        home_stats = (
            row["fthg"],
            row["ftag"],
            row["hst"],
            row["ast"],
            (0, 1, 3)[outcome],
        )
        away_stats = (
            row["ftag"],
            row["fthg"],
            row["ast"],
            row["hst"],
            (3, 1, 0)[outcome],
        )
        home_games.append(
            dict(
                zip(STATS, home_stats),
                elo=state["home_elo"] + elo_delta,
                day=match_date,
            )
        )
        away_games.append(
            dict(
                zip(STATS, away_stats),
                elo=state["away_elo"] - elo_delta,
                day=match_date,
            )
        )
        states.append(state)
    return states, games_by_team


def features(matches, columns):
    rows = [
        {name: state[name] for name in columns} for state in replay_matches(matches)[0]
    ]
    return [row for row in rows if None not in row.values()]


def training_rows(matches, *replay_args):
    return [
        state
        for state in replay_matches(matches, *replay_args)[0]
        if None not in map(state.get, FEATURES)
    ]


def fixture_features(fixture, matches, k_factor=20, home_advantage=60, window_size=5):
    """Return the fixture with its features and ``low_confidence`` flag, computed from the full match history."""
    games_by_team = replay_matches(
        [row for row in matches if row["league"] == fixture["league"]],
        k_factor,
        home_advantage,
    )[1]
    all_games = [game for games in games_by_team.values() for game in games]
    feature_row = dict(fixture, low_confidence=False)
    for venue in VENUES:
        games = games_by_team.get((fixture["league"], fixture[f"{venue}_team"]))
        team_features = (
            {"elo": games[-1]["elo"], **form(games, window_size)}
            if games
            else {"elo": 1500.0, **form(all_games, 10**9)}
        )
        feature_row |= {
            f"{venue}_{name}": value for name, value in team_features.items()
        }
        feature_row["low_confidence"] |= not games
    return feature_row | {"elo_diff": feature_row["home_elo"] - feature_row["away_elo"]}


def ratings(matches):
    return [
        dict(
            league=league,
            team=team,
            elo=games[-1]["elo"],
            n_matches=len(games),
            last_date=games[-1]["day"],
        )
        for (league, team), games in replay_matches(matches)[1].items()
    ]


def current_form(matches):
    return [
        dict(
            league=league,
            team=team,
            n_recent=len(games[-5:]),
            last_date=games[-1]["day"],
            **form(games),
        )
        for (league, team), games in replay_matches(matches)[1].items()
    ]


def connected_pools(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def _design_matrices(train, test, feature_names):
    x_train, x_test = (
        np.array([[row[n] for n in feature_names] for row in rows], float)
        for rows in (train, test)
    )
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    return [
        np.c_[(values - x_train.mean(axis=0)) / scale, np.ones(len(values))]
        for values in (x_train, x_test)
    ]


def predict_logistic(train, test, feature_names, penalty=1.0):
    """Return A, D and H probabilities for the test rows from a multinomial logistic regression.

    The model is fitted to convergence by descent with a fixed upper bound on the Hessian.
    """

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    x_train, x_test = _design_matrices(train, test, feature_names)
    y_one_hot = np.array([[row["ftr"] == code for code in "ADH"] for row in train])
    class_mask = y_one_hot.any(axis=0)
    ridge = penalty * np.diag([1.0] * len(feature_names) + [0.0])
    inverse_hessian_bound = np.linalg.inv(x_train.T @ x_train / 2 + ridge)
    weights = np.zeros((len(ridge), class_mask.sum()))
    step = np.inf
    while np.abs(step).max() > 1e-11:
        step = inverse_hessian_bound @ (
            x_train.T @ (softmax(x_train @ weights) - y_one_hot[:, class_mask])
            + ridge @ weights
        )
        weights -= step
    probabilities = np.zeros((len(test), 3))
    probabilities[:, class_mask] = softmax(x_test @ weights)
    return probabilities


def score_rows(train, rows):
    """Return the rows with predicted outcome probabilities, which are None if any feature is missing."""
    complete_rows = [row for row in rows if None not in map(row.get, FEATURES)]
    probabilities = iter(predict_logistic(train, complete_rows, FEATURES).tolist())
    columns = ("p_away", "p_draw", "p_home")
    return [
        row
        | dict(
            zip(columns, next(probabilities) if row in complete_rows else [None] * 3)
        )
        for row in rows
    ]


def evaluate_logistic(train, test, feature_names, penalty=1.0):
    probabilities = predict_logistic(train, test, feature_names, penalty)
    labels = np.array(["ADH".index(row["ftr"]) for row in test])
    return {
        "n_train": len(train),
        "log_loss": float(-np.log(probabilities[np.arange(len(test)), labels]).mean()),
        "accuracy": float((probabilities.argmax(axis=1) == labels).mean()),
    }


def predict_ridge(train, test, feature_names, target, alpha=10.0):
    x_train, x_test = _design_matrices(train, test, feature_names)
    normal_matrix = x_train.T @ x_train + alpha * np.diag(
        [1.0] * len(feature_names) + [0.0]
    )
    return x_test @ np.linalg.solve(
        normal_matrix, x_train.T @ [row[target] for row in train]
    )
