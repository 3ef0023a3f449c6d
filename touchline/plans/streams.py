"""Plans that run a streaming job until all available input is processed and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.shared import build_store_with_logistic_model
from touchline.schemas import MATCH_COLUMNS
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import downloads, fixtures, results, teams


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each season file once on arrival and return all loaded matches."""
    store = TableStore.scratch(spark)
    downloads.start_loading(
        store, stream_table(spark, data_dir, "season_files")
    ).awaitTermination()
    return store.read("matches")


def stream_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each match in the feed, excluding matches whose latest version is invalid."""
    store = TableStore.scratch(spark)
    results.start_clean_results(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("results").select(
        "match_id", "message_id", "sent_at", *MATCH_COLUMNS[1:]
    )


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's league standings."""
    store = TableStore.scratch(spark)
    results.start_standings(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("standings")


def stream_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, invalid and late messages per league and week."""
    store = TableStore.scratch(spark)
    results.start_feed_audit(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("feed_audit")


def stream_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after processing the match history and the feed."""
    store = TableStore.scratch(spark)
    history = read_table(spark, data_dir, "match_results")
    teams.start_ratings(
        store, history, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("ratings")


def stream_current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five-match form after processing the match history and the feed."""
    store = TableStore.scratch(spark)
    history = read_table(spark, data_dir, "match_results")
    teams.start_form(
        store, history, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("form")


def stream_fixture_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fixture on arrival with a previously saved logistic model."""
    fixture_stream = stream_table(spark, data_dir, "upcoming_fixtures")
    store = build_store_with_logistic_model(spark, data_dir)
    fixtures.start_predictions(store, fixture_stream).awaitTermination()
    return fixtures.read_predictions(store)


def stream_fixture_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fixture, joined with its result if one has arrived."""
    store = TableStore.scratch(spark)
    fixture_stream = stream_table(spark, data_dir, "upcoming_fixtures")
    fixtures.start_fixture_results(
        store, fixture_stream, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.read("fixture_results")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "result_feed")
