"""Result feed consumers reach the same final state regardless of batching, redelivery or restarts."""

import random

import pytest

from tests.support import brute_force, odd_rows
from tests.support.compare import assert_same_rows, records, run_named_query
from tests.support.rows import (
    make_fixture,
    make_input_df,
    write_input_file,
    match,
    make_message,
    random_matches,
)
from tests.support.spark import crash_before_commit
from touchline import cli
from touchline.jobs.features import build_refreshable_features, refresh_features
from touchline.sources.tables import stream_table
from touchline.streaming import results
from touchline.streaming.launch import launch_job
from touchline.streaming.retention import RETENTION_SETTING

TEAMS = ["Ash", "Birch", "Cedar", "Dale"]
HISTORY = [
    *random_matches(1, 40, TEAMS, range(30)),
    *random_matches(2, 20, TEAMS, range(30), 100, league="South"),
    *random_matches(3, 10, TEAMS, range(30), 200, league="Quiet"),
    match(300, "Ash", "One-off", day=29),
    match(301, league="Doomed"),
]
FIXTURES = [
    make_fixture(i, home, away)
    for i, (home, away) in enumerate((h, a) for h in [*TEAMS, None] for a in TEAMS)
]


def make_feed_batches():
    """Return three batches with inserts, conflicting versions, updates, tombstones and redeliveries."""
    rng = random.Random(4)
    versions = [
        *random_matches(5, 25, TEAMS, range(365, 380), 400, season="2627"),
        *random_matches(6, 12, [*TEAMS, "Elm"], range(365, 380), 400, season="2627"),
        *random_matches(
            7, 8, TEAMS, range(365, 380), 420, season="2627", league="South"
        ),
        *random_matches(8, 4, TEAMS, range(30), 10),
    ]
    messages = [
        make_message(i, version, hour=100 * rng.randrange(4))
        for i, version in enumerate(versions)
    ]
    messages += rng.sample(messages, 15)
    rng.shuffle(messages)
    provisional = match(500, "Ash", "Birch", day=364, season="2627")
    tombstones = [
        match(300, ftr=None),
        match(301, ftr=None, league="Doomed"),
        {**provisional, "ftr": None},
    ]
    return (
        [*messages[::3], make_message(900, provisional)],
        [
            *messages[1::3],
            *(
                make_message(901 + i, version, hour=1)
                for i, version in enumerate(tombstones)
            ),
        ],
        [*messages[2::3], make_message(900, provisional)],
    )


OUTPUTS = {
    "stream_season_files": "matches",
    "stream_clean_matches": "results",
    "stream_standings": "standings",
    "stream_feed_audit": "feed_audit",
    "stream_elo_ratings": "ratings",
    "stream_current_form": "form",
    "stream_fixture_results": "fixture_results",
}


def test_batch_retry_is_idempotent_when_checkpoint_commit_is_missing(
    spark, store, tmp_path
):
    def run_stream():
        results.start_feed_audit(
            store, stream_table(spark, str(tmp_path), "result_feed")
        ).awaitTermination()
        return records(store.read("feed_audit"))

    write_input_file(tmp_path, "result_feed", make_feed_batches()[0])
    expected = run_stream()
    commit_files = list((tmp_path / "store/streams/feed_audit/commits").iterdir())
    assert commit_files
    for file in commit_files:
        file.unlink()
    assert_same_rows(run_stream(), expected)


def test_retention_deletes_only_superseded_folders_from_current_run(
    spark, store, tmp_path
):
    def run_stream(*batches):
        for batch in batches:
            write_input_file(tmp_path, "result_feed", batch)
        messages_df = stream_table(
            spark, str(tmp_path), "result_feed", files_per_batch=1
        )
        results.start_feed_audit(store, messages_df).awaitTermination()

    first, second, third = make_feed_batches()
    run_stream(first)
    first_run_folders = set((tmp_path / "store/data").iterdir())
    spark.conf.set(RETENTION_SETTING, "0")
    try:
        run_stream(second[:9], second[9:], third[:9], third[9:])
    finally:
        spark.conf.unset(RETENTION_SETTING)
    assert store.superseded_folders() == sorted(
        f"file:{folder}" for folder in first_run_folders
    )
    assert store.read("feed_audit").groupBy().sum("n_deliveries").first()[0] == len(
        first + second + third
    )


def test_redelivered_file_is_ingested_once(spark, store, tmp_path):
    for _ in range(2):
        write_input_file(tmp_path, "season_files", odd_rows.SEASON_FILES)
        assert (
            cli.main(
                ["stream", "matches", "--input", str(tmp_path), "--output", store.root]
            )
            == 0
        )
    assert store.read("matches").count() == 4
    reasons = sorted(store.read("landed_files").select("file_id", "reason").collect())
    assert [reason for _, reason in reasons] == [
        None,
        None,
        "no_matches",
        "no_result_column",
        "no_body",
        "no_body",
    ]


def test_store_rejects_second_feed_consumer(spark, store, tmp_path):
    write_input_file(tmp_path, "result_feed", make_feed_batches()[0])
    launch_job("results", store, str(tmp_path)).awaitTermination()
    with pytest.raises(Exception, match="already follows the feed for 'results'"):
        launch_job("standings", store, str(tmp_path)).awaitTermination()


def test_invalid_messages_are_quarantined_once_even_if_superseded(
    spark, store, tmp_path
):
    invalid_message = make_message(1, match(1, ftr="X"))
    for batch in (
        [invalid_message, invalid_message, make_message(2, match(1), hour=1)],
        [invalid_message, make_message(3, match(2, day=None))],
    ):
        write_input_file(tmp_path, "result_feed", batch)
    messages_df = stream_table(spark, str(tmp_path), "result_feed", files_per_batch=1)
    results.start_clean_results(store, messages_df).awaitTermination()
    quarantine_df = store.read("rejected_messages").select("message_id", "reason")
    assert sorted(quarantine_df.collect()) == [(1, "unknown_result"), (3, "bad_date")]


def assert_consistent(store, messages):
    merged_rows = brute_force.upsert_messages(HISTORY, messages)
    features_df = store.read("features")
    assert_same_rows(
        features_df, brute_force.features(merged_rows, features_df.columns)
    )
    assert_same_rows(store.read("ratings"), brute_force.ratings(merged_rows))


def test_refresh_of_features_and_team_state_is_atomic_and_idempotent(spark, store):
    build_refreshable_features(store, make_input_df(spark, "match_results", HISTORY))
    first, second, third = make_feed_batches()
    refresh_features(store, make_input_df(spark, "result_feed", first))
    with crash_before_commit():
        refresh_features(store, make_input_df(spark, "result_feed", second))
    assert_consistent(store, first)
    for _ in range(2):
        refresh_features(store, make_input_df(spark, "result_feed", second + third))
        assert_consistent(store, first + second + third)


def test_oversized_league_refreshes_from_stored_state(spark, store, limit_groups_to):
    build_refreshable_features(store, make_input_df(spark, "match_results", HISTORY))
    versions = [
        *random_matches(9, 10, TEAMS[:2], range(365, 380), 400),
        *random_matches(10, 10, TEAMS[2:], range(365, 380), 500),
    ]
    messages = [make_message(i, version) for i, version in enumerate(versions)]
    limit_groups_to(12)
    refresh_features(store, make_input_df(spark, "result_feed", messages))
    assert_consistent(store, messages)
