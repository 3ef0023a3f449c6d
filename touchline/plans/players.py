"""Player season statistics and projections of goals plus assists per 90 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.seasons import LAST_SEASON
from touchline.jobs import dashboard, studies
from touchline.models import baselines
from touchline.models import players as models
from touchline.operators import players, profiles
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table

_HELD_OUT_COLUMNS = ("player", "ga_p90", models.PREDICTION, models.TARGET)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stints into one row per player and season."""
    return players.aggregate_season_totals(read_table(spark, data_dir, "player_stints"))


def player_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates, start ratio and position flags for player seasons with at least 450 minutes."""
    return players.build_season_features(read_table(spark, data_dir, "player_stints"))


def player_season_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each player season with the player's rate in the immediately following season."""
    return players.build_season_pairs(player_season_features(spark, data_dir))


def returning_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular players who are retained, lose playing time or drop out, to show the models' coverage."""
    return players.summarize_player_retention(
        read_table(spark, data_dir, "player_stints")
    )


def approx_player_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of player rates by season and position."""
    return profiles.compute_player_rate_quantiles(
        player_season_features(spark, data_dir)
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of a baseline that predicts every player repeats last season's rate."""
    return baselines.evaluate_persistence_baseline(
        players.filter_usable_pairs(player_season_features(spark, data_dir))
    )


def top_current_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten held-out players by current rate, with their actual next-season rate."""
    pairs = players.filter_usable_pairs(player_season_features(spark, data_dir))
    top_players = players.top_by_current_rate(
        pairs.filter(F.col("season") == models.TEST_SEASON)
    )
    return top_players.select(
        "player", "list_no", "team", "playing_time_min", "ga_p90", models.TARGET
    )


def player_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's prediction for every held-out player."""
    split = _build_pair_split(spark, data_dir)
    return models.project(models.fit_ridge(split.train), split.test).select(
        *_HELD_OUT_COLUMNS
    )


def player_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction for every held-out player."""
    split = _build_pair_split(spark, data_dir)
    forest = models.fit_player_forest(split.train)
    return models.project(forest, split.test).select(*_HELD_OUT_COLUMNS)


def player_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both player models' errors with the persistence baseline and report which model is selected."""
    return models.hold_player_contest(_build_pair_split(spark, data_dir)).standings


def player_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's projection and the actual next-season rate for every held-out player."""
    stints = read_table(spark, data_dir, "player_stints")
    return dashboard.project_players(TableStore.scratch(spark), stints)


def top_projected_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten held-out players by the best model's projected rate."""
    return players.build_leaderboard(
        player_projections(spark, data_dir), F.col("predicted_ga_per90")
    )


def regression_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best model's predicted regression to the mean with actuals for the top ten player seasons."""
    split = _build_pair_split(spark, data_dir)
    best_model = models.hold_player_contest(split).winner
    return models.regression_to_mean(models.project(best_model, split.test))


def player_next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next season's rate for each of last season's regular players, using the best model."""
    best_model = models.hold_player_contest(_build_pair_split(spark, data_dir)).winner
    last_season_features = player_season_features(spark, data_dir).filter(
        F.col("season") == LAST_SEASON
    )
    return models.project(best_model, last_season_features).select(
        "player", "team", "age", "ga_p90", models.PREDICTION, "model_name"
    )


def expected_goals_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge projections for held-out players with and without expected goals, which some exports include."""
    return studies.study_expected_goals(
        TableStore.scratch(spark), read_table(spark, data_dir, "player_files")
    )


def _build_pair_split(spark: SparkSession, data_dir: str) -> models.PairSplit:
    return models.PairSplit.of(player_season_features(spark, data_dir))
