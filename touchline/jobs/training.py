"""Train, save and load outcome models."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.errors import MissingInputError, SettingsMismatchError
from touchline.functions.seasons import CURRENT_SEASON, week_start
from touchline.jobs.features import build_features_and_state
from touchline.jobs.reporting import log, record_summary
from touchline.jobs.settings import (
    FeatureSettings,
    record_feature_settings,
    get_settings_stamp,
)
from touchline.models import leagues, outcome, walk_forward
from touchline.models.forest import OutcomeForest, get_top_features
from touchline.models.logistic import LogisticModel
from touchline.models.shared_fit import fit_logistic
from touchline.models.splits import SeasonSplit
from touchline.operators.ratings import select_best_rules
from touchline.sources.scratch import materialize_with_cleanup, materialize, job_scope
from touchline.sources.store import Commit, TableStore

OUTCOME_MODEL = "outcome_model"
_MODEL_CLASSES = {
    model_class.name: model_class for model_class in (LogisticModel, OutcomeForest)
}


def split_features(store: TableStore) -> SeasonSplit:
    """Split the stored ``features`` into training and test sets, and report their sizes and seasons."""
    split = SeasonSplit.latest(store.read("features"))
    with store.commit() as commit:
        record_summary(commit, "split", split.sizes())
    return split


def train_outcome_model(store: TableStore) -> outcome.ModelComparison:
    """Fit both classifiers on the stored ``features`` and save the better one without refitting it."""
    comparison = outcome.compare_models(split_features(store))
    forest = comparison.winner if isinstance(comparison.winner, OutcomeForest) else None
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: record_summary(commit, "outcome models", comparison.standings()),
            lambda: record_summary(
                commit, "class scores", comparison.classification_report()
            ),
            lambda: record_summary(
                commit, "confusion matrix", comparison.confusion_matrix()
            ),
            lambda: record_summary(
                commit, "top features", get_top_features(store.spark, forest)
            ),
            lambda: save_model(commit, comparison.winner),
        )
    return comparison


def retrain_with_settings(
    store: TableStore,
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    league_rules: DataFrame | None = None,
) -> None:
    """Rebuild features and team state with per-league Elo rules, then fit and save a logistic model.

    If ``league_rules`` is omitted, each league uses the best rule found by the parameter search.
    """
    build_features_and_state(
        store,
        matches,
        settings,
        select_best_rules(matches) if league_rules is None else league_rules,
    )
    with store.commit() as commit:
        save_model(
            commit, fit_logistic(SeasonSplit.latest(commit.read("features")).train)
        )


def save_model(commit: Commit, model: outcome.OutcomeModel | None) -> None:
    """Save ``model`` as the store's outcome model, tagged with the settings of the stored ``features``.

    Passing None removes the previous model, which is now stale.
    """
    if model is None:
        log.warning(
            "The features span fewer than two seasons, so there is no outcome model."
        )
        commit.withdraw(OUTCOME_MODEL)
    else:
        model.save(commit.spark, commit.folder(OUTCOME_MODEL))
        commit.note(OUTCOME_MODEL, model.name)
        record_feature_settings(
            commit, OUTCOME_MODEL, get_settings_stamp(commit, "features")
        )


def require_same_settings(store: TableStore, settings_stamp: dict) -> None:
    """Raise if a saved model exists and was trained with feature settings that differ from ``settings_stamp``."""
    if (
        store.has(OUTCOME_MODEL)
        and (model_stamp := get_settings_stamp(store, OUTCOME_MODEL)) != settings_stamp
    ):
        raise SettingsMismatchError(
            f"The model was fitted under {model_stamp}, but its input has {settings_stamp}; retrain it."
        )


def load_scoring_state(store: TableStore) -> DataFrame:
    """Load ``team_state``, raising if the saved model was trained with different settings."""
    team_state = store.read("team_state")
    require_same_settings(store, get_settings_stamp(store, "team_state"))
    return team_state


def load_model(store: TableStore) -> outcome.OutcomeModel:
    """Load the saved outcome model, including its scaling, classes and feature list."""
    model_path = store.location(OUTCOME_MODEL)
    return _MODEL_CLASSES[store.noted(OUTCOME_MODEL)].load(store.spark, model_path)


def load_model_if_exists(store: TableStore) -> outcome.OutcomeModel | None:
    """Load the saved outcome model, or return None if there is none."""
    return load_model(store) if store.has(OUTCOME_MODEL) else None


def train_league_models(store: TableStore, features: DataFrame) -> DataFrame:
    """Overwrite ``league_models`` with one model per trainable league, and return the scores for all leagues."""
    splits = materialize(leagues.compute_league_splits(features))
    with job_scope(store.spark, features), store.commit() as commit:
        models = commit.replace(
            "league_models", leagues.fit_league_models(features, splits)
        )
    return materialize_with_cleanup(
        features, lambda df: leagues.evaluate_league_models(df, splits, models)
    )


def load_league_model(store: TableStore, league: str) -> LogisticModel:
    """Load the saved model for ``league``."""
    model_row = store.read("league_models").filter(F.col("league") == league).first()
    if model_row is None:
        raise MissingInputError(f"There is no model for the league '{league}'.")
    return LogisticModel(**model_row["model"].asDict())


def retrain_weekly(
    store: TableStore,
    features: DataFrame,
    season: str = CURRENT_SEASON,
    weeks_per_commit: int = 1,
) -> DataFrame:
    """Fit a model before each week of ``season``, evaluate it on that week, and return the scores.

    Models are appended to ``weekly_models`` and scores to ``weekly_scores``. Each week is committed on
    completion and never recomputed, and its model warm-starts the next fit. When ``weeks_per_commit`` is
    above 1, the weeks in a batch share their passes over the features and are committed together.
    """
    weekly_features = features.withColumn("week_start", week_start(F.col("match_date")))
    test_df = weekly_features.filter(F.col("season") == season)
    weeks = walk_forward.list_periods(test_df, "week_start")
    if store.has("weekly_scores"):
        completed_weeks = set(
            walk_forward.list_periods(store.read("weekly_scores"), "week_start")
        )
        weeks = [week for week in weeks if week not in completed_weeks]
    cutoff_summaries = walk_forward.summarize_before_cutoffs(
        weekly_features, "week_start", weeks
    )
    for week_batch in list(batched(weeks, weeks_per_commit)) or [()]:
        models = walk_forward.fit_before_cutoffs(
            weekly_features,
            "week_start",
            week_batch,
            near=_load_latest_weekly_model(store),
            known=cutoff_summaries,
        )
        with store.commit() as commit:
            commit.append("weekly_models", models)
            commit.append(
                "weekly_scores",
                walk_forward.score_by_period(test_df, models).drop("baseline"),
            )
    return store.read("weekly_scores")


def _load_latest_weekly_model(store: TableStore) -> LogisticModel | None:
    if not store.has("weekly_models"):
        return None
    latest_row = (
        store.read("weekly_models").dropna().orderBy(F.desc("week_start")).first()
    )
    return latest_row and LogisticModel(**latest_row["model"].asDict())
