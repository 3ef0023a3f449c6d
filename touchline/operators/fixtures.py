"""Model features, match history and result lookups for upcoming fixtures.

Teams are joined on league and exact name. No join forces a broadcast, because every input grows
with the number of teams; Spark automatically broadcasts those that it measures to be small.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import is_clean
from touchline.functions.seasons import LAST_SEASON
from touchline.operators.elo import BASE_RATING
from touchline.operators.ordered import top_n_per_group
from touchline.operators.sides import teams
from touchline.operators.skew import shuffle_for_skew_join
from touchline.schemas import (
    FIXTURE_COLUMNS,
    FORM_COLUMNS,
    MATCH_FEATURES,
    MATCH_ORDER,
    PAIRING_KEY,
    TEAM_KEY,
    VENUES,
)
from touchline.sources.scratch import materialize

# The dashboard uses default form for unseen teams, and constant shots on target for every team.
DASHBOARD_DEFAULT_FORM = {"form_pts": 1.35, "form_gf": 1.4, "form_ga": 1.4}
DASHBOARD_SHOTS_ON_TARGET = 4.5

RESULT_COLUMNS = ("match_id", "match_date", "fthg", "ftag", "ftr")


def build_fixture_features(
    fixtures: DataFrame, state: DataFrame, league_form: DataFrame
) -> DataFrame:
    """Build the 13 features for each fixture. Unseen teams default to a 1500 rating and league-average form."""
    with_averages = fixtures.join(
        shuffle_for_skew_join(league_form.select("league", *FORM_COLUMNS)),
        "league",
        "left",
    )
    default_form = {name: F.col(name) for name in FORM_COLUMNS}
    return _with_team_state(with_averages, state, default_form).select(
        *FIXTURE_COLUMNS, *MATCH_FEATURES, "low_confidence"
    )


def build_dashboard_features(fixtures: DataFrame, state: DataFrame) -> DataFrame:
    """Build the dashboard's version of the features, using constants for shots and for unseen teams."""
    default_form = {
        name: F.lit(value) for name, value in DASHBOARD_DEFAULT_FORM.items()
    }
    shot_features = {
        name: F.lit(DASHBOARD_SHOTS_ON_TARGET)
        for name in MATCH_FEATURES
        if "_sot_" in name
    }
    with_state = _with_team_state(fixtures, state, default_form)
    return with_state.withColumns(shot_features).select(
        *FIXTURE_COLUMNS, *MATCH_FEATURES
    )


def get_fixture_teams(fixtures: DataFrame) -> DataFrame:
    """Return each team in the fixtures with its ``n_fixtures`` and ``first_fixture_id``."""
    team_names = F.array_compact(F.array_distinct(F.array("home_team", "away_team")))
    return (
        fixtures.select("fixture_id", "league", F.explode(team_names).alias("team"))
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("n_fixtures"),
            F.min("fixture_id").alias("first_fixture_id"),
        )
    )


def find_unseen_teams(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Return fixture teams with no clean match in their league, such as promoted or misspelt teams."""
    known_teams = materialize(teams(matches.filter(is_clean())))
    known_leagues = (
        known_teams.select("league")
        .distinct()
        .withColumn("league_has_history", F.lit(True))
    )
    return (
        get_fixture_teams(fixtures)
        .join(known_teams, list(TEAM_KEY), "left_anti")
        .join(known_leagues, "league", "left")
        .fillna(False, ["league_has_history"])
    )


def find_absent_teams(
    fixtures: DataFrame, matches: DataFrame, season: str = LAST_SEASON
) -> DataFrame:
    """Return fixture teams with no match row, clean or not, in their league for ``season``."""
    season_teams = teams(matches.filter(F.col("season") == season))
    return get_fixture_teams(fixtures).join(season_teams, list(TEAM_KEY), "left_anti")


def find_past_meetings(
    fixtures: DataFrame, matches: DataFrame, season: str = LAST_SEASON
) -> DataFrame:
    """Return every stored head-to-head match in ``season`` for each fixture, at either venue."""

    def with_pair_key(df: DataFrame) -> DataFrame:
        team_columns = ["home_team", "away_team"]
        pair_columns = {
            "first_team": F.least(*team_columns),
            "second_team": F.greatest(*team_columns),
        }
        has_both_teams = F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
        return df.filter(has_both_teams).withColumns(pair_columns)

    pair_key = ["league", "first_team", "second_team"]
    output_columns = [
        "match_id",
        "league",
        "match_date",
        "home_team",
        "away_team",
        "fthg",
        "ftag",
        "ftr",
    ]
    season_matches = (
        matches.filter(F.col("season") == season).select(output_columns).distinct()
    )
    fixture_pairs = with_pair_key(fixtures).select(
        "fixture_id", *pair_key, F.col("home_team").alias("host")
    )
    return fixture_pairs.join(with_pair_key(season_matches), pair_key).select(
        "fixture_id",
        *output_columns,
        (F.col("home_team") == F.col("host")).alias("same_venue"),
    )


def with_results(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the result of the earliest match with the same league, home team and away team, or nulls if none exists."""
    first_results = top_n_per_group(matches, PAIRING_KEY, MATCH_ORDER, 1).select(
        *PAIRING_KEY, *RESULT_COLUMNS
    )
    return fixtures.join(first_results, list(PAIRING_KEY), "left").select(
        *fixtures.columns, *RESULT_COLUMNS
    )


def _with_team_state(
    fixtures: DataFrame, state: DataFrame, default_form: Mapping[str, Column]
) -> DataFrame:
    """Join both teams' ratings and form. Defaults apply only to unseen teams: a known team's null form stays null."""
    defaults = {"elo": F.lit(BASE_RATING), **default_form}
    features = {}
    for venue in VENUES:
        venue_state = state.select(*TEAM_KEY, F.struct(*defaults)).toDF(
            "league", f"{venue}_team", venue
        )
        fixtures = fixtures.join(venue_state, ["league", f"{venue}_team"], "left")
        for name, default in defaults.items():
            team_state = F.col(venue)
            features[f"{venue}_{name}"] = F.when(
                team_state.isNull(), default
            ).otherwise(team_state[name])
    return fixtures.withColumns(features).withColumns(
        {
            "elo_diff": F.col("home_elo") - F.col("away_elo"),
            "low_confidence": F.col("home").isNull() | F.col("away").isNull(),
        }
    )
