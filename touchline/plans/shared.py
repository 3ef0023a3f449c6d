"""Setup steps shared by several plans."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.concurrency import run_concurrently
from touchline.jobs import training
from touchline.jobs.features import build_features_and_state, store_team_state
from touchline.jobs.settings import FeatureSettings
from touchline.models.shared_fit import fit_logistic
from touchline.models.splits import SeasonSplit
from touchline.operators.features import (
    elo_diff,
    build_match_features,
    prematch_state,
    select_training_rows,
)
from touchline.schemas import MATCH_FEATURES
from touchline.sources.scratch import materialize_with_cleanup, job_scope
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build historical match features without dates or team names, materialized once for repeated reads."""
    drop_columns = ("match_date", "home_team", "away_team", "elo_diff")
    features_df = materialize_with_cleanup(
        read_table(spark, data_dir, "match_results"),
        lambda df: build_match_features(df).drop(*drop_columns),
    )
    return features_df.withColumn("elo_diff", elo_diff()).select(
        "match_id", "league", "season", *MATCH_FEATURES, "ftr"
    )


def build_store_with_features(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store with a ``features`` table built from the match history."""
    store = TableStore.scratch(spark)
    matches = read_table(spark, data_dir, "match_results")
    with job_scope(spark, matches), store.commit() as commit:
        commit.replace("features", build_match_features(matches))
    return store


def latest_season_split(spark: SparkSession, data_dir: str) -> SeasonSplit:
    """Split the training table, holding out the latest season as the test set."""
    return SeasonSplit.latest(build_training_table(spark, data_dir))


def build_store_with_logistic_model(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store with the logistic model and team state built from the match history."""
    store = TableStore.scratch(spark)
    matches = read_table(spark, data_dir, "match_results")
    with job_scope(spark, matches), store.commit() as commit:
        state = materialize_with_cleanup(matches, prematch_state)
        run_concurrently(
            spark,
            lambda: training.save_model(
                commit,
                fit_logistic(SeasonSplit.latest(select_training_rows(state)).train),
            ),
            lambda: store_team_state(commit, state, FeatureSettings().stamp()),
        )
    return store


def build_store_with_best_model(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store with the best classifier and team state built from the match history."""
    store = TableStore.scratch(spark)
    build_features_and_state(store, read_table(spark, data_dir, "match_results"))
    training.train_outcome_model(store)
    return store


def unique_database_name() -> str:
    """Generate a database name that is unique across runs."""
    return f"touchline_{uuid.uuid4().hex}"
