"""Evaluate the predictive value of additional source columns: bookmaker odds and expected goals."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.jobs.reporting import replace_and_report, record_summary
from touchline.jobs.settings import PlayerSettings
from touchline.models import market, outcome
from touchline.models.evaluation import mean_absolute_error
from touchline.models.players import PREDICTION, TARGET, fit_ridge, project
from touchline.models.shared_fit import fit_logistic
from touchline.models.splits import SeasonSplit
from touchline.operators import players
from touchline.sources import player_files, season_files
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore
from touchline.sources.tables import ensure_parallelism

_STUDY_MODELS = {
    "predicted_without_xg": players.PLAYER_FEATURES,
    "predicted_with_xg": (*players.PLAYER_FEATURES, "xg_p90"),
}


def benchmark_against_odds(
    store: TableStore,
    files: DataFrame,
    odds_headers: Sequence[str] = market.ODDS_HEADERS,
) -> DataFrame:
    """Compare the logistic model with the odds on the held-out season; store and return ``bookmaker_benchmark``.

    The stored ``features`` must have been built from ``files``. The three ``odds_headers`` columns are read
    separately and joined on the line key, so they cannot leak into training and files without odds remain usable.
    """
    split = SeasonSplit.latest(store.read("features"))
    predictions = season_files.with_line_key(
        outcome.predict_outcomes(fit_logistic(split.train), split.test)
    )
    test_files = files.filter(F.col("season") == F.lit(split.test_season))
    scores = market.compare_with_market(
        predictions,
        market.compute_implied_probabilities(
            ensure_parallelism(test_files, "file_id"), odds_headers
        ),
    )
    count_metrics = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_test", "n_priced")
    ]
    with store.commit() as commit:
        return replace_and_report(
            commit, "bookmaker_benchmark", scores, "priced matches", count_metrics
        )


def study_expected_goals(
    store: TableStore, files: DataFrame, settings: PlayerSettings = PlayerSettings()
) -> DataFrame:
    """Store and return ``expected_goals_study``: ridge projections with and without expected goals per 90.

    Both models are trained and evaluated on the same season pairs, those with expected goals in the first season.
    Their errors are reported along with the persistence baseline's error and the number of excluded pairs.
    """
    typed_rows = player_files.read_typed(
        ensure_parallelism(files, "file_id"), {"expected_xg": "double"}
    )
    stints = materialize(player_files.as_stints(typed_rows))
    season_pairs = materialize(
        players.filter_usable_pairs(
            players.build_season_features(stints, settings.min_minutes)
        )
        .filter(F.col("season").isin(settings.train_season, settings.test_season))
        .join(players.compute_expected_goal_rates(stints), ["season", "player"], "left")
    )
    pairs_with_xg = season_pairs.filter(F.col("xg_p90").isNotNull())
    train, test = (
        pairs_with_xg.filter(F.col("season") == season)
        for season in (settings.train_season, settings.test_season)
    )
    fit_tasks = [
        partial(fit_ridge, train, features=feature_cols)
        for feature_cols in _STUDY_MODELS.values()
    ]
    for name, model in zip(_STUDY_MODELS, run_concurrently(store.spark, *fit_tasks)):
        test = (
            project(model, test).withColumnRenamed(PREDICTION, name).drop("model_name")
        )

    prediction_cols = {
        "persistence": "ga_p90",
        **{name.removeprefix("predicted_"): name for name in _STUDY_MODELS},
    }
    error_metrics = [
        mean_absolute_error(prediction_col, TARGET).alias(name)
        for name, prediction_col in prediction_cols.items()
    ]
    coverage_metrics = [
        F.count("xg_p90").alias("n_used"),
        F.count_if(F.col("xg_p90").isNull()).alias("n_without_xg"),
    ]
    with store.commit() as commit:
        record_summary(
            commit,
            "pairs with expected goals",
            season_pairs.groupBy("season").agg(*coverage_metrics),
        )
        report_df = test.select("player", "ga_p90", "xg_p90", *_STUDY_MODELS, TARGET)
        return replace_and_report(
            commit,
            "expected_goals_study",
            report_df,
            "mean absolute errors",
            error_metrics,
        )
