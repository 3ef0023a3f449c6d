import pytest

from tests.support.spark import crash_before_commit
from touchline.concurrency import run_concurrently
from touchline.errors import MissingInputError, OutputConflictError
from touchline.sources import scratch
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table


def ids(df):
    return sorted(row["id"] for row in df.collect())


def test_missing_table_error_includes_table_name(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="features"):
        store.read("features")
    with pytest.raises(MissingInputError, match="match_results"):
        read_table(spark, str(tmp_path), "match_results")


def test_failed_commit_leaves_store_unchanged(spark, store):
    with store.commit() as commit:
        commit.replace("first", spark.range(2))
    with crash_before_commit(), store.commit() as commit:
        commit.replace("first", spark.range(5))
        commit.replace("second", spark.range(5))
        commit.note("progress", 1)
    reopened_store = TableStore(spark, store.root)
    assert ids(reopened_store.read("first")) == [0, 1]
    assert not reopened_store.has("second")
    assert reopened_store.noted("progress") is None
    assert len(reopened_store.superseded_folders()) == 2


def test_reads_are_snapshot_isolated(spark, store):
    with store.commit() as commit:
        snapshot_df = commit.replace("numbers", spark.range(2))
    with TableStore(spark, store.root).commit() as commit:
        commit.append("numbers", spark.range(7, 8))
    assert ids(snapshot_df) == [0, 1]
    assert ids(store.read("numbers")) == [0, 1, 7]


def test_concurrent_commit_raises_conflict(spark, store):
    with pytest.raises(OutputConflictError), store.commit() as slow_commit:
        slow_commit.note("writer", "slow")
        with TableStore(spark, store.root).commit() as quick_commit:
            quick_commit.note("writer", "quick")
    assert store.noted("writer") == "quick"


def test_small_patches_keep_base_files_and_large_patches_trigger_compaction(
    spark, store
):
    expected_ids = set()

    def patch_and_verify(deleted_ids: range, inserted_ids: range):
        deletes_df, inserts_df = (
            spark.range(id_range.start, id_range.stop, 1, 1)
            for id_range in (deleted_ids, inserted_ids)
        )
        with store.commit() as commit:
            commit.patch("numbers", deletes_df if deleted_ids else None, inserts_df)
        expected_ids.difference_update(deleted_ids)
        expected_ids.update(inserted_ids)
        assert ids(store.read("numbers")) == sorted(expected_ids)
        return commit.folders("numbers")

    [base_folder] = patch_and_verify(range(0), range(40_000))
    _, delta_folder = patch_and_verify(range(100, 3_000), range(200, 3_000))
    for start in range(0, 120, 30):
        patch_and_verify(range(start, start + 45), range(start + 10, start + 40))
        folders = patch_and_verify(range(0), range(50_000 + start, 50_002 + start))
        assert folders[:2] == [base_folder, delta_folder] and len(folders) <= 4
    patch_and_verify(range(10, 39_998), range(10, 11))
    assert len(patch_and_verify(range(6, 11), range(7, 8))) == 1


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.shared.dir")
    spark.conf.set("test.shared.dir", str(tmp_path))
    unscoped_df = scratch.materialize(spark.range(3))
    files_before = set(tmp_path.rglob("*.parquet"))
    with scratch.scratch_scope(spark):
        run_concurrently(spark, lambda: scratch.materialize(unscoped_df))
        assert set(tmp_path.rglob("*.parquet")) > files_before > set()
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert ids(unscoped_df) == [0, 1, 2]
