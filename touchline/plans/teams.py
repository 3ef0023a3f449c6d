"""Team form and Elo ratings."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import dashboard
from touchline.operators import aliases, form, ratings, sides
from touchline.operators.cleaning import clean_matches
from touchline.schemas import FORM_STATS
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table


def team_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each cleaned match into two rows, one per team."""
    valid_matches = clean_matches(
        read_table(spark, data_dir, "match_results"), [*form.LOG_INPUTS, "season"]
    )
    team_log_df = sides.team_log(
        valid_matches, ["match_id", "league", "season", "match_date"]
    )
    return team_log_df.select(
        "match_id", "venue", "league", "season", "match_date", "team", *FORM_STATS
    )


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-match form over a rolling window of its previous five matches."""
    return form.compute_rolling_form(read_table(spark, data_dir, "match_results"))


def current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over its last five matches."""
    return form.compute_current_form(read_table(spark, data_dir, "match_results"))


def league_average_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's all-time averages, used to impute form for teams with no match history."""
    return form.compute_league_average_form(
        read_table(spark, data_dir, "match_results")
    )


def elo_prematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pre-match ratings and the resulting rating change for every match."""
    return ratings.compute_prematch_ratings(
        read_table(spark, data_dir, "match_results")
    )


def elo_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rating after its latest match."""
    return ratings.compute_current_ratings(read_table(spark, data_dir, "match_results"))


def elo_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's rating changes per season."""
    return ratings.summarize_season_ratings(
        read_table(spark, data_dir, "match_results")
    )


def elo_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine combinations of K-factor and home advantage to find the best for each league."""
    return ratings.grid_search_rules(read_table(spark, data_dir, "match_results"))


def elo_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual results for each rating difference bucket."""
    return ratings.compute_calibration(read_table(spark, data_dir, "match_results"))


def rating_points_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between ratings and points for each league and season."""
    return ratings.correlate_ratings_with_points(
        read_table(spark, data_dir, "match_results")
    )


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by matches, within which ratings are comparable."""
    return ratings.find_rating_pools(read_table(spark, data_dir, "match_results"))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's ranked table of ratings and recent form."""
    state = ratings.team_state(read_table(spark, data_dir, "match_results"))
    return dashboard.export_team_ratings(TableStore.scratch(spark), state)


def top_rated_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five teams per league from the dashboard's ratings table."""
    return ratings.top_rated(
        ratings.build_team_ratings(read_table(spark, data_dir, "match_results"))
    )


def team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map alternative team name spellings in the match history to their canonical names."""
    return aliases.team_aliases(read_table(spark, data_dir, "match_results"))


def merged_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each team's rating with aliases resolved to canonical names, and report the rating change."""
    matches = read_table(spark, data_dir, "match_results")
    return aliases.merged_ratings(matches, materialize(aliases.team_aliases(matches)))
