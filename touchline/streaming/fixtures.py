"""Streaming jobs that predict announced fixtures and join them to their results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.seasons import CURRENT_SEASON
from touchline.jobs.predictions import features_from_state
from touchline.jobs.training import load_model_if_exists
from touchline.jobs.versions import accept_messages
from touchline.models import outcome
from touchline.operators import feed
from touchline.operators.fixtures import RESULT_COLUMNS, with_results
from touchline.schemas import FIXTURE_COLUMNS, PAIRING_KEY, RESULT_FEED
from touchline.sources.layout import TableLayout, lookup_by_keys
from touchline.sources.scratch import materialize
from touchline.sources.store import Commit, TableStore
from touchline.streaming.runner import checkpointed_writer, start_batch_updates

_PAIRING_LAYOUT = TableLayout(order=PAIRING_KEY)
_PREDICTION_SCHEMA = (
    "fixture_id long, league string, home_team string, away_team string,"
    " p_home double, p_draw double, p_away double, pick string, low_confidence boolean"
)


def start_predictions(
    store: TableStore, fixtures: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that scores each announced fixture using the model and team state stored at startup."""
    model = load_model_if_exists(store)
    predictions_df = outcome.predict_fixtures(
        model, features_from_state(store, fixtures)
    )
    writer = checkpointed_writer(predictions_df, store, "predictions", every)
    return writer.format("parquet").start(_predictions_path(store))


def read_predictions(store: TableStore) -> DataFrame:
    """Read the predictions written so far by ``start_predictions``."""
    return store.spark.read.schema(_PREDICTION_SCHEMA).parquet(_predictions_path(store))


def start_fixture_results(
    store: TableStore,
    fixtures: DataFrame,
    messages_df: DataFrame,
    season: str = CURRENT_SEASON,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins each fixture to its latest result in ``fixture_results``, whichever arrives first.

    A stream-stream join cannot retract a row when a result is annulled, so the streams are unioned
    instead. Each micro-batch joins its new fixtures and the fixtures whose matches changed.
    """
    events_df = fixtures.unionByName(messages_df, allowMissingColumns=True)
    return start_batch_updates(
        events_df,
        store,
        "fixture_results",
        partial(_update_fixture_results, season),
        every,
    )


def _predictions_path(store: TableStore) -> str:
    return f"{store.root}/announced_predictions"


def _update_fixture_results(season: str, commit: Commit, events_df: DataFrame) -> None:
    new_fixtures_df = events_df.dropna(subset="fixture_id").select(*FIXTURE_COLUMNS)
    messages_df = events_df.dropna(subset="message_id").select(RESULT_FEED.names)
    changes = accept_messages(commit, messages_df, "fixture_results")
    played_df = feed.played_in(changes.accepted, season).select(
        *PAIRING_KEY, *RESULT_COLUMNS
    )
    commit.patch("played_matches", changes.match_ids, played_df, _PAIRING_LAYOUT)
    existing_df = commit.read("fixture_results", like=new_fixtures_df)
    affected_df = lookup_by_keys(
        existing_df, changes.accepted.unionByName(changes.replaced), *PAIRING_KEY
    )
    pending_df = materialize(
        new_fixtures_df.unionByName(affected_df.select(*FIXTURE_COLUMNS)).distinct()
    )
    joined_df = with_results(
        pending_df,
        lookup_by_keys(commit.read("played_matches"), pending_df, *PAIRING_KEY),
    )
    commit.patch(
        "fixture_results", pending_df.select("fixture_id"), joined_df, _PAIRING_LAYOUT
    )
