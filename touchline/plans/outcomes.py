"""Home/draw/away models: baselines, training, backtests and fixture predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.results import PROBABILITY_COLUMNS
from touchline.jobs import (
    collect,
    dashboard,
    matchweek,
    predictions,
    stages,
    studies,
    training,
)
from touchline.jobs.features import (
    LEAGUE_RULES_TABLE,
    build_features,
    build_features_and_state,
)
from touchline.jobs.settings import FeatureSettings
from touchline.models import baselines, outcome, walk_forward
from touchline.models.forest import fit_forest, get_top_features
from touchline.models.shared_fit import fit_logistic
from touchline.operators import elo, features, feed, fixtures, title_race
from touchline.plans.shared import (
    latest_season_split,
    unique_database_name,
    build_store_with_best_model,
    build_store_with_features,
    build_store_with_logistic_model,
    build_training_table,
)
from touchline.schemas import LEADING_FEATURES
from touchline.sources.scratch import materialize
from touchline.sources.season_files import with_match_ids
from touchline.sources.store import TableStore
from touchline.sources.tables import has_table, read_table

TUNED_FORM_SPAN = 8
_HELD_OUT_COLUMNS = ("match_id", "league", "ftr", *PROBABILITY_COLUMNS, "predicted")


def class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and the majority-class baseline that a classifier has to beat."""
    return baselines.class_baseline(_training_set_without_ratings(spark, data_dir))


def rule_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for two rule-based baselines on the test season."""
    return baselines.evaluate_rule_baselines(
        _training_set_without_ratings(spark, data_dir)
    )


def outcome_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for every match in the held-out season with logistic regression."""
    split = latest_season_split(spark, data_dir)
    return outcome.predict_outcomes(fit_logistic(split.train), split.test).select(
        *_HELD_OUT_COLUMNS
    )


def outcome_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for every match in the held-out season with a random forest."""
    split = latest_season_split(spark, data_dir)
    return outcome.predict_outcomes(fit_forest(split.train), split.test).select(
        *_HELD_OUT_COLUMNS
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's six most important features."""
    return get_top_features(
        spark, fit_forest(latest_season_split(spark, data_dir).train)
    )


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers and report their accuracy on the held-out season and which one was saved."""
    return training.train_outcome_model(
        build_store_with_features(spark, data_dir)
    ).standings()


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's precision, recall and F1 on the held-out season."""
    return outcome.compare_models(
        latest_season_split(spark, data_dir)
    ).classification_report()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's confusion matrix on the held-out season."""
    return outcome.compare_models(
        latest_season_split(spark, data_dir)
    ).confusion_matrix()


def outcome_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularization strengths and two tree depths, validating on the season before the test season."""
    return outcome.tune_hyperparameters(build_training_table(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a logistic model, then score every match with it."""
    split = latest_season_split(spark, data_dir)
    store = TableStore.scratch(spark)
    with store.commit() as commit:
        training.save_model(commit, fit_logistic(split.train))
    loaded_model = training.load_model_if_exists(TableStore(spark, store.root))
    in_training = (F.col("split_name") == "train").alias("in_training")
    return outcome.predict_outcomes(loaded_model, split.labelled()).select(
        "match_id", "league", "season", "ftr", in_training, *PROBABILITY_COLUMNS
    )


def league_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one logistic model per league and return their metrics."""
    return training.train_league_models(
        TableStore.scratch(spark), build_training_table(spark, data_dir)
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating the logistic model on each season after training on earlier ones."""
    return walk_forward.backtest_by_season(build_training_table(spark, data_dir))


def matchweek_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain before each week of the current season and return the metrics."""
    latest_versions = feed.latest_versions(read_table(spark, data_dir, "result_feed"))
    matches = feed.overlay(
        read_table(spark, data_dir, "match_results"), materialize(latest_versions)
    )
    features_df = materialize(features.build_match_features(matches))
    return training.retrain_weekly(TableStore.scratch(spark), features_df)


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's probabilities and predicted outcome for every upcoming fixture."""
    upcoming = read_table(spark, data_dir, "upcoming_fixtures")
    return predictions.predict_fixtures(
        build_store_with_best_model(spark, data_dir), upcoming
    )


def dashboard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the best classifier's percentages and predicted outcomes for the dashboard."""
    has_fixtures = has_table(spark, data_dir, "upcoming_fixtures")
    upcoming = (
        read_table(spark, data_dir, "upcoming_fixtures") if has_fixtures else None
    )
    return dashboard.export_predictions(
        build_store_with_best_model(spark, data_dir), upcoming
    )


def fixture_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate pre-season predictions against actual results, reporting low-confidence fixtures separately."""
    store = build_store_with_logistic_model(spark, data_dir)
    features_df = predictions.features_from_state(
        store, read_table(spark, data_dir, "upcoming_fixtures")
    )
    predictions_df = outcome.score(training.load_model_if_exists(store), features_df)
    played_matches = feed.played_in(
        feed.latest_versions(read_table(spark, data_dir, "result_feed"))
    )
    return outcome.evaluate_fixture_predictions(
        fixtures.with_results(predictions_df, played_matches)
    )


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's expected points from upcoming fixtures, and its title and top-five probabilities."""
    upcoming = read_table(spark, data_dir, "upcoming_fixtures")
    return predictions.project_season(
        build_store_with_logistic_model(spark, data_dir), upcoming
    )


def fixture_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' title and top-five probabilities for each possible result of each upcoming fixture."""
    upcoming = read_table(spark, data_dir, "upcoming_fixtures")
    return predictions.weigh_fixtures(
        build_store_with_logistic_model(spark, data_dir), upcoming
    )


def season_rank_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current standings with each team's best and worst possible rank given the remaining fixtures."""
    results_df = materialize(
        feed.played_in(feed.latest_versions(read_table(spark, data_dir, "result_feed")))
    )
    return title_race.rank_bounds(
        title_race.table_so_far(
            read_table(spark, data_dir, "upcoming_fixtures"), results_df
        )
    )


def running_season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project final points and finishing probabilities from points earned and a model fitted on all results to date."""
    store = TableStore.scratch(spark)
    latest_versions = materialize(
        feed.latest_versions(read_table(spark, data_dir, "result_feed"))
    )
    merged_matches = feed.overlay(
        read_table(spark, data_dir, "match_results"), latest_versions
    )
    build_features_and_state(
        store, materialize(merged_matches.select(*features.FEATURE_INPUTS))
    )
    with store.commit() as commit:
        training.save_model(commit, fit_logistic(commit.read("features")))
    upcoming = read_table(spark, data_dir, "upcoming_fixtures")
    return predictions.project_running_season(
        store, upcoming, feed.played_in(latest_versions)
    )


def retrain_with_tuned_settings(
    spark: SparkSession, data_dir: str, form_span: int = TUNED_FORM_SPAN
) -> DataFrame:
    """Rebuild features with each league's best Elo parameters and a longer form window, retrain and score fixtures."""
    store = TableStore.scratch(spark)
    settings = FeatureSettings(form_span=form_span)
    training.retrain_with_settings(
        store, read_table(spark, data_dir, "match_results"), settings
    )
    predictions_df = predictions.explained_predictions(
        store, read_table(spark, data_dir, "upcoming_fixtures")
    )
    return elo.with_league_rules(
        predictions_df, store.read(LEAGUE_RULES_TABLE), settings.rule
    ).select(
        "fixture_id",
        "league",
        *elo.RULE_COLUMNS,
        *LEADING_FEATURES,
        *PROBABILITY_COLUMNS,
        "low_confidence"
    )


def bookmaker_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the logistic model against the odds in the season files, per league, on the same held-out matches."""
    store = TableStore.scratch(spark)
    season_files = read_table(spark, data_dir, "season_files")
    build_features(
        store, materialize(with_match_ids(collect.refresh_seasons(store, season_files)))
    )
    return studies.benchmark_against_odds(store, season_files)


def run_matchweek_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the result feed, retrain on all data and predict the remaining fixtures."""
    run = stages.Run(data_dir, TableStore.scratch(spark), unique_database_name())
    return matchweek.run_update(run).drop("pick")


def point_in_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the prediction for each current-season match using only data reported as of its match date."""
    history, messages = (
        read_table(spark, data_dir, name) for name in ("match_results", "result_feed")
    )
    return predictions.reconstruct_predictions(
        build_store_with_logistic_model(spark, data_dir), history, messages
    )


def _training_set_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = read_table(spark, data_dir, "match_results")
    return features.compute_prematch_form(matches).filter(features.is_complete())
