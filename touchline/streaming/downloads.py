"""Streaming ingestion of season files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.concurrency import run_concurrently
from touchline.sources import season_files
from touchline.sources.store import Commit, TableStore
from touchline.sources.tables import ensure_parallelism
from touchline.streaming.runner import start_batch_updates


def start_loading(
    store: TableStore, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the rows of each new file to ``matches``.

    ``landed_files`` records every file seen, with the ``reason`` if it was skipped. Redelivered
    files are ignored.
    """
    return start_batch_updates(files_df, store, "season_files", _append_files, every)


def _append_files(commit: Commit, files_df: DataFrame) -> None:
    new_files_df = ensure_parallelism(files_df, "file_id").join(
        commit.read("landed_files", like=files_df), "file_id", "left_anti"
    )
    run_concurrently(
        commit.spark,
        lambda: commit.append("matches", season_files.read_matches(new_files_df)),
        lambda: commit.append(
            "landed_files", season_files.with_skip_reason(new_files_df).drop("body")
        ),
    )
