"""Team ratings and form, bootstrapped from match history and updated incrementally from the result feed.

The history is read once. Each micro-batch then reads only the Parquet pages near the matches it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.concurrency import run_concurrently
from touchline.jobs.versions import accept_results, store_places
from touchline.operators import elo, form, sides
from touchline.operators.cleaning import clean_matches
from touchline.operators.ordered import cluster_by_keys
from touchline.operators.rewind import BY_TEAM, BY_YEAR_AND_LEAGUE, Rewind, with_year
from touchline.schemas import MATCH_LOOKUP_COLUMNS, TEAM_KEY
from touchline.sources.layout import lookup_by_keys
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.store import Commit, TableStore
from touchline.streaming.runner import start_batch_updates


def start_ratings(
    store: TableStore,
    history_df: DataFrame,
    messages_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``ratings``, replaying only the matches that a change can affect."""
    if not store.has("rated_matches"):
        with scratch_scope(store.spark), store.commit() as commit:
            rated_df = commit.replace(
                "rated_matches",
                with_year(elo.rated_matches(history_df)),
                BY_YEAR_AND_LEAGUE,
            )
            run_concurrently(
                store.spark,
                lambda: commit.replace(
                    "ratings", elo.get_closing_ratings(rated_df), BY_TEAM
                ),
                lambda: store_places(commit, rated_df),
            )
    return start_batch_updates(messages_df, store, "ratings", _update_ratings, every)


def start_form(
    store: TableStore,
    history_df: DataFrame,
    messages_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``form`` from each team's rows in the ``recent_matches`` table.

    ``team_log`` is read only to backfill teams that had a recent match retracted by an amendment.
    """
    if not store.has("form"):
        with scratch_scope(store.spark), store.commit() as commit:
            played_df = materialize(clean_matches(history_df, form.LOG_INPUTS))
            team_log_df, _ = run_concurrently(
                store.spark,
                lambda: commit.replace(
                    "team_log",
                    cluster_by_keys(sides.team_log(played_df), TEAM_KEY),
                    BY_TEAM,
                ),
                lambda: store_places(commit, played_df),
            )
            recent_df = commit.replace(
                "recent_matches", form.recent_matches(team_log_df), BY_TEAM
            )
            commit.replace("form", form.aggregate_form(recent_df))
    return start_batch_updates(messages_df, store, "form", _update_form, every)


def _update_ratings(commit: Commit, messages_df: DataFrame) -> None:
    rewind = Rewind(
        commit.read("rated_matches"),
        *accept_results(commit, messages_df, "ratings"),
        elo.REPLAY_COLUMNS
    )
    opening_df = rewind.state_at_cut(commit.read("ratings"), elo.get_closing_ratings)
    replayed_df = materialize(elo.rated_matches(rewind.pending, opening=opening_df))
    run_concurrently(
        commit.spark,
        lambda: commit.patch("rated_matches", rewind.stale_ids, with_year(replayed_df)),
        lambda: commit.patch(
            "ratings",
            rewind.teams,
            elo.get_closing_ratings(replayed_df, opening=opening_df),
        ),
    )


def _update_form(commit: Commit, messages_df: DataFrame) -> None:
    added_df, retracted_df = accept_results(commit, messages_df, "form")
    affected_teams_df = materialize(
        sides.teams(added_df.select(*MATCH_LOOKUP_COLUMNS).unionByName(retracted_df))
    )
    existing_df = materialize(
        lookup_by_keys(commit.read("recent_matches"), affected_teams_df, *TEAM_KEY)
    )
    backfill_teams_df = materialize(
        existing_df.join(retracted_df, "match_id", "left_semi").select(*TEAM_KEY)
    )
    prior_matches_df = existing_df.join(
        backfill_teams_df, list(TEAM_KEY), "left_anti"
    ).unionByName(
        lookup_by_keys(commit.read("team_log"), backfill_teams_df, *TEAM_KEY).join(
            retracted_df, "match_id", "left_anti"
        )
    )
    recent_df = materialize(
        form.recent_matches(prior_matches_df.unionByName(sides.team_log(added_df)))
    )
    run_concurrently(
        commit.spark,
        lambda: commit.patch(
            "team_log", retracted_df.select("match_id"), sides.team_log(added_df)
        ),
        lambda: commit.patch("recent_matches", affected_teams_df, recent_df),
        lambda: commit.patch("form", affected_teams_df, form.aggregate_form(recent_df)),
    )
