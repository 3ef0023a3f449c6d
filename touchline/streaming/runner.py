"""Write a stream to a store with exactly-once semantics for each micro-batch.

These jobs accept arbitrarily late messages, so a watermark could never evict their state. State is
kept in the store's tables instead of executor memory, and each micro-batch rewrites only what it
changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.scratch import scratch_scope
from touchline.sources.store import Commit, TableStore
from touchline.streaming.retention import RetentionCleaner


def checkpointed_writer(
    stream_df: DataFrame, store: TableStore, name: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under the store's root folder.

    ``every`` is the trigger interval, e.g. ``"1 minute"``. If it is None, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    return writer.trigger(**trigger)


def start_batch_updates(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    update_fn: Callable[[Commit, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``update_fn`` to each micro-batch and commit its changes atomically with the batch ID.

    If Spark replays a committed batch after a restart, it is detected by its ID and skipped.
    """
    progress_key = f"last batch of {name}"
    cleaner = RetentionCleaner(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.noted(progress_key) != batch_id:
            with scratch_scope(store.spark), store.commit() as commit:
                previous_folders = commit.all_folders()
                update_fn(commit, batch_df)
                commit.note(progress_key, batch_id)
            cleaner.after_commit(
                commit.all_folders() - previous_folders, commit.all_folders()
            )

    return (
        checkpointed_writer(stream_df, store, name, every)
        .foreachBatch(process_batch)
        .start()
    )
