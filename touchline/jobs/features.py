"""Build the ``features`` table and update it incrementally from the result feed."""

from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.results import OUTCOMES, count_outcome
from touchline.jobs.reporting import replace_and_report, record_summary
from touchline.jobs.settings import (
    FeatureSettings,
    record_feature_settings,
    get_settings_stamp,
)
from touchline.jobs.versions import VERSIONS, accept_results, store_places
from touchline.models.evaluation import majority_share
from touchline.operators import cleaning, elo, features, form
from touchline.operators.ratings import team_state_from_rated
from touchline.operators.rewind import BY_TEAM, BY_YEAR_AND_LEAGUE, Rewind, with_year
from touchline.operators.sides import team_log
from touchline.schemas import TEAM_KEY
from touchline.session import disable_arrow_byte_limit
from touchline.sources.scratch import materialize_with_cleanup, materialize, job_scope
from touchline.sources.store import Commit, TableStore

LEAGUE_RULES_TABLE = "league_rules"


def build_features(
    store: TableStore, matches: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build the training table from raw match history, overwrite ``features`` with it, and return it."""
    prematch_state = features.prematch_state(matches, settings.rule, settings.form_span)
    with disable_arrow_byte_limit(store.spark), store.commit() as commit:
        commit.withdraw(LEAGUE_RULES_TABLE)
        return _store_features(commit, matches, prematch_state, settings.stamp())


def build_features_and_state(
    store: TableStore,
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    league_rules: DataFrame | None = None,
) -> None:
    """Like ``build_features``, but also store the state needed to score fixtures, computed from the same replay.

    ``league_rules`` overrides ``k_factor`` and ``home_advantage`` per league, and is stored as well.
    """
    with job_scope(store.spark, matches), store.commit() as commit:
        league_rules = _store_league_rules(commit, league_rules)
        rule = settings.rule
        span = settings.form_span
        settings_stamp = settings.stamp(league_rules)
        prematch_state = materialize_with_cleanup(
            matches,
            lambda df: features.prematch_state(
                df, rule, span, league_rules=league_rules
            ),
        )
        run_concurrently(
            store.spark,
            lambda: _store_features(commit, matches, prematch_state, settings_stamp),
            lambda: store_team_state(commit, prematch_state, settings_stamp),
        )


def store_team_state(
    commit: Commit, prematch_state: DataFrame, settings_stamp: dict
) -> None:
    """Overwrite ``team_state`` and ``league_form`` from a ``prematch_state`` computed with ``settings_stamp``."""
    with disable_arrow_byte_limit(commit.spark):
        _store_scoring_state(
            commit,
            team_state_from_rated(prematch_state, settings_stamp["form_span"]),
            prematch_state,
            settings_stamp,
        )


def store_refreshed_team_state(commit: Commit) -> None:
    """Overwrite ``team_state`` and ``league_form`` from the state maintained by ``refresh_features``."""
    ratings = commit.read("ratings").select(*TEAM_KEY, "elo")
    team_state = form.aggregate_form(commit.read("recent_matches")).join(
        ratings, list(TEAM_KEY)
    )
    _store_scoring_state(
        commit,
        team_state,
        commit.read("prematch_state"),
        get_settings_stamp(commit, "features"),
    )


def load_feature_settings(
    store: TableStore,
) -> tuple[FeatureSettings, DataFrame | None]:
    """Return the settings and league rules (if any) used to build the stored ``features``."""
    settings_stamp = get_settings_stamp(store, "features")
    settings = FeatureSettings(
        *(settings_stamp[field.name] for field in fields(FeatureSettings))
    )
    return settings, (
        store.read(LEAGUE_RULES_TABLE) if store.has(LEAGUE_RULES_TABLE) else None
    )


def build_refreshable_features(
    store: TableStore,
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    league_rules: DataFrame | None = None,
) -> None:
    """Store ``features`` along with the state that ``refresh_features`` needs for incremental updates.

    This covers the ``settings``, any ``league_rules``, ``prematch_state`` (which includes incomplete matches),
    and the per-team tables ``ratings`` and ``recent_matches``.
    """
    with disable_arrow_byte_limit(store.spark), store.commit() as commit:
        league_rules = _store_league_rules(commit, league_rules)
        replayed = features.prematch_state(
            matches, settings.rule, settings.form_span, league_rules=league_rules
        )
        prematch_state = commit.replace(
            "prematch_state", with_year(replayed), BY_YEAR_AND_LEAGUE
        )
        commit.withdraw(VERSIONS)
        record_feature_settings(commit, "features", settings.stamp(league_rules))
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                "features", features.select_training_rows(prematch_state)
            ),
            lambda: commit.replace(
                "ratings", elo.get_closing_ratings(prematch_state), BY_TEAM
            ),
            lambda: commit.replace(
                "recent_matches",
                _get_recent_matches(settings.form_span, prematch_state),
                BY_TEAM,
            ),
            lambda: store_places(commit, prematch_state),
        )


def refresh_features(store: TableStore, messages: DataFrame) -> DataFrame:
    """Apply feed messages to features and team state in one commit, and return ``features``.

    Only matches that the changes can affect are replayed.
    """
    stored_state = store.read("prematch_state")
    settings, league_rules = load_feature_settings(store)
    span = settings.form_span
    with store.commit() as commit:
        rewind = Rewind(
            stored_state,
            *accept_results(commit, messages, "features"),
            features.FEATURE_INPUTS,
            span
        )
        ratings, recent_matches = run_concurrently(
            store.spark,
            lambda: rewind.state_at_cut(
                commit.read("ratings"), elo.get_closing_ratings
            ),
            lambda: rewind.state_at_cut(
                commit.read("recent_matches"), partial(_get_recent_matches, span)
            ),
        )
        replayed = materialize(
            features.prematch_state(
                rewind.pending,
                settings.rule,
                span,
                ratings,
                recent_matches,
                league_rules,
            )
        )
        updated_recent_matches = form.recent_matches(
            recent_matches.unionByName(team_log(replayed)), span
        )
        run_concurrently(
            store.spark,
            lambda: commit.patch(
                "prematch_state", rewind.stale_ids, with_year(replayed)
            ),
            lambda: commit.patch(
                "features", rewind.stale_ids, features.select_training_rows(replayed)
            ),
            lambda: commit.patch(
                "ratings",
                rewind.teams,
                elo.get_closing_ratings(replayed, opening=ratings),
            ),
            lambda: commit.patch(
                "recent_matches", rewind.teams, updated_recent_matches
            ),
        )
    return store.read("features")


def _store_features(
    commit: Commit, matches: DataFrame, prematch_state: DataFrame, settings_stamp: dict
) -> DataFrame:
    label_metrics = [
        F.count("*").alias("n_rows"),
        *(count_outcome(code).alias(code) for code in OUTCOMES),
        majority_share().alias("majority_share"),
    ]
    features_df, _ = run_concurrently(
        commit.spark,
        lambda: replace_and_report(
            commit,
            "features",
            features.select_training_rows(prematch_state),
            "labels",
            label_metrics,
        ),
        lambda: record_summary(
            commit, "cleaning", cleaning.audit_row_counts(matches, keys=())
        ),
    )
    cleaning.require_unique(features_df, ["match_id"], "features")
    record_feature_settings(commit, "features", settings_stamp)
    commit.withdraw("prematch_state")
    return features_df


def _store_league_rules(
    commit: Commit, league_rules: DataFrame | None
) -> DataFrame | None:
    if league_rules is None:
        commit.withdraw(LEAGUE_RULES_TABLE)
        return None
    stored_rules = commit.replace(
        LEAGUE_RULES_TABLE, league_rules.select("league", *elo.RULE_COLUMNS)
    )
    cleaning.require_unique(stored_rules, ["league"], LEAGUE_RULES_TABLE)
    return stored_rules


def _store_scoring_state(
    commit: Commit, team_state: DataFrame, played: DataFrame, settings_stamp: dict
) -> None:
    record_feature_settings(commit, "team_state", settings_stamp)
    run_concurrently(
        commit.spark,
        lambda: commit.replace("team_state", team_state),
        lambda: commit.replace("league_form", form.aggregate_league_form(played)),
    )


def _get_recent_matches(span: int, played: DataFrame) -> DataFrame:
    latest_matches = elo.prune_to_latest_matches(
        played.select(*form.LOG_INPUTS, *elo.MATCHES_PLAYED_COLUMNS), span
    )
    return form.recent_matches(team_log(latest_matches), span)
