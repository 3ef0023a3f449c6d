"""Retention cleanup that bounds the storage used by a running stream."""

import time

from touchline.sources import files
from touchline.sources.store import TableStore

RETENTION_SETTING = "spark.touchline.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3600


class RetentionCleaner:
    """Deletes folders written by the current run of a stream once they have been superseded for the retention period.

    The delay lets in-flight readers finish with their snapshot. Folders from earlier runs are never deleted.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._seconds = float(
            store.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        self._in_use: set[str] = set()
        self._outdated_since: dict[str, float] = {}

    def after_commit(
        self, written_folders: set[str], current_folders: set[str]
    ) -> None:
        """Track the folders that a published commit wrote or superseded, and delete any that have expired."""
        now = time.monotonic()
        self._outdated_since |= dict.fromkeys(self._in_use - current_folders, now)
        self._in_use = (self._in_use | written_folders) & current_folders
        for folder, superseded_at in list(self._outdated_since.items()):
            if now - superseded_at >= self._seconds:
                files.remove_created_folder(
                    self._store.spark, f"{self._store.root}/{folder}"
                )
                del self._outdated_since[folder]
