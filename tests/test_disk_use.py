"""Intermediate scratch tables and shuffle files are cleaned up before model training starts."""

import pyarrow.parquet as pq
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import write_input_file, make_two_seasons
from tests.support.spark import assert_no_leaked_shuffles
from touchline.jobs import features as feature_jobs
from touchline.plans import shared
from touchline.session import SHUFFLE_CLEANUP_SETTING
from touchline.sources.tables import read_table

ROWS = make_two_seasons(0) + make_two_seasons(1, league="South")[:40]


@pytest.fixture
def history_dir(tmp_path, limit_groups_to) -> str:
    """Return an input directory with one league below the group size limit and one above it."""
    limit_groups_to(90)
    write_input_file(tmp_path / "input", "match_results", ROWS)
    return str(tmp_path / "input")


@pytest.fixture
def scratch_tables(tmp_path, monkeypatch):
    """Return a function that lists the directories of the test's scratch tables still on disk."""
    monkeypatch.setattr(
        "touchline.sources.scratch._shared_folder",
        lambda spark: str(tmp_path / "scratch"),
    )
    return lambda: {
        path.parent
        for path in (tmp_path / "scratch").rglob("*.parquet")
        if path.parent.name != "content"
    }


def test_training_table_prunes_columns_and_leaves_no_intermediate_data(
    spark, history_dir, scratch_tables
):
    with assert_no_leaked_shuffles(spark):
        training_df = shared.build_training_table(spark, history_dir)
    [table_dir] = scratch_tables()
    assert not {"match_date", "home_team", "away_team", "elo_diff"} & set(
        pq.read_table(table_dir).column_names
    )
    assert_same_rows(training_df, brute_force.features(ROWS, training_df.columns))
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_replayed_matches_are_deleted_after_features_and_team_state_are_written(
    spark, store, history_dir, scratch_tables
):
    with assert_no_leaked_shuffles(spark):
        feature_jobs.build_features_and_state(
            store, read_table(spark, history_dir, "match_results")
        )
    assert not scratch_tables()
    features_df = store.read("features")
    assert_same_rows(features_df, brute_force.features(ROWS, features_df.columns))
    assert store.read("team_state").count() == len(brute_force.ratings(ROWS))


def test_only_replayed_matches_are_retained_while_writing_features_and_team_state(
    spark, store, history_dir, scratch_tables, monkeypatch
):
    retained_dirs = []
    monkeypatch.setattr(
        feature_jobs,
        "store_team_state",
        lambda *_: retained_dirs.extend(scratch_tables()),
    )
    feature_jobs.build_features_and_state(
        store, read_table(spark, history_dir, "match_results")
    )
    assert len(retained_dirs) == 1


def test_only_stored_features_remain_on_disk_before_training(
    spark, history_dir, scratch_tables
):
    with assert_no_leaked_shuffles(spark):
        features_df = shared.build_store_with_features(spark, history_dir).read(
            "features"
        )
    assert not scratch_tables()
    assert_same_rows(features_df, brute_force.features(ROWS, features_df.columns))
