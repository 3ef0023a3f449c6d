"""A Parquet store for job outputs with atomic multi-table commits.

Plain Parquet has no transactions: overwriting a folder exposes partial writes, and a job cannot
overwrite its own input. Here every write goes to a new folder, and a small versioned manifest,
published last, lists the current folders. An interrupted job leaves the previous manifest in effect.
A store supports one writer at a time, and this module never deletes anything.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.concurrency import run_concurrently
from touchline.errors import MissingInputError
from touchline.sources import files
from touchline.sources.layout import TableLayout
from touchline.sources.scratch import create_scratch_folder

# Compact a part once the later parts exceed this fraction of its size, to keep the part count low.
_COMPACTION_RATIO = 0.25
# A few hundred thousand Parquet rows, which one task can sort in memory to anti-join the replaced rows.
BYTES_PER_TASK = 8_000_000


class _Part(NamedTuple):
    """A single write to a table. If ``key`` is set, it also stores the keys whose earlier rows it replaces."""

    folder: str
    key: list[str] | None = None
    size: int = 0


class TableStore:
    """Named tables, models and metadata stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        file_names = files.list_names(spark, f"{self.root}/manifests")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._number = max(versions, default=1) - 1
        self._manifest: dict[str, dict] = {
            "parts": {},
            "schemas": {},
            "layouts": {},
            "notes": {},
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty temporary store that lasts until the active scratch scope or the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def has(self, name: str) -> bool:
        """Return whether a table or model with this name exists."""
        return self._current().has(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self._current().read(name)

    def location(self, name: str) -> str:
        """Return the path of a model, or of a table's oldest part."""
        return f"{self.root}/{self._current().folders(name)[0]}/content"

    def version(self, name: str) -> str | None:
        """Return a token that changes whenever the table or model does, or None if it does not exist."""
        return self._current().folders(name)[-1] if self.has(name) else None

    def noted(self, key: str) -> Any:
        """Return the last committed metadata value for ``key``, or None."""
        return self._current().noted(key)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention policy may delete while no job is running."""
        existing_folders = {
            f"data/{name}" for name in files.list_names(self.spark, f"{self.root}/data")
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(existing_folders - self._current().all_folders())
        ]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and publish them atomically if the block exits without an error."""
        manifest = copy.deepcopy(self._current().manifest)
        path = self._manifest_path(self._number + 1)
        yield Commit(self.spark, self.root, manifest)
        files.publish_text(self.spark, path, json.dumps(manifest))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _current(self) -> "Snapshot":
        while files.exists(
            self.spark, path := self._manifest_path(version := self._number + 1)
        ):
            self._manifest, self._number = (
                self._manifest | json.loads(files.read_text(self.spark, path)),
                version,
            )
        return Snapshot(self.spark, self.root, self._manifest)


class Snapshot:
    """A view of a store's tables as of one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, dict]):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def has(self, name: str) -> bool:
        """Return whether a table or model with this name exists."""
        return name in self.manifest["parts"]

    def noted(self, key: str) -> Any:
        """Return the metadata value for ``key``, or None."""
        return self.manifest["notes"].get(key)

    def folders(self, name: str) -> list[str]:
        """Return the folders of a table or model, oldest first."""
        return [part.folder for part in self._parts(name)]

    def all_folders(self) -> set[str]:
        """Return the folders of all tables and models."""
        return {
            folder for name in self.manifest["parts"] for folder in self.folders(name)
        }

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the schema of ``like`` if given, or raise."""
        if like is not None and not self.has(name):
            return like.limit(0)
        return self._rows(name, self._parts(name))

    def _parts(self, name: str) -> list[_Part]:
        if not self.has(name):
            raise MissingInputError(
                f"'{name}' is missing from {self.root}; run the job that produces it first."
            )
        return [_Part(*part) for part in self.manifest["parts"][name]]

    def _scan(self, name: str, folder: str) -> DataFrame:
        schema = StructType.fromJson(self.manifest["schemas"][name])
        return (
            self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").to(schema)
        )

    def _keys(self, name: str, part: _Part) -> DataFrame | None:
        return (
            self._scan(name, f"{part.folder}/keys").select(part.key)
            if part.key
            else None
        )

    def _rows(self, name: str, parts: Sequence[_Part]) -> DataFrame:
        df = self._scan(name, f"{parts[0].folder}/content")
        n_tasks = sum(part.size for part in parts) // BYTES_PER_TASK
        for part in parts[1:]:
            keys = self._keys(name, part)
            if keys is not None and n_tasks > int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            ):
                # The join shuffles the rows into the same number of partitions, unless the keys are broadcast.
                keys = keys.repartition(n_tasks, *part.key)
            df = _upsert(df, keys, self._scan(name, f"{part.folder}/content"))
        return df


class Commit(Snapshot):
    """Staged changes to a store that are written but not yet visible to other readers."""

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. Later writes reuse ``layout``."""
        self.manifest["layouts"][name] = layout
        self.manifest["parts"][name] = [self._write(name, df, None)]
        self.manifest["schemas"][name] = df.schema.toNullable().jsonValue()
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Append rows to a table, creating it with ``layout`` if it does not exist."""
        self.patch(name, None, df, layout)

    def patch(
        self,
        name: str,
        keys: DataFrame | None,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Upsert ``df``, replacing all rows that match one of the non-null ``keys``.

        A key with no rows in ``df`` is deleted. The amortized write cost scales with the size of
        the changes rather than the size of the table.
        """
        if not self.has(name):
            self.replace(name, df, layout)
            return
        parts = self._parts(name)
        retained_parts = _parts_to_keep(parts, None if keys is None else keys.columns)
        if parts_to_compact := parts[len(retained_parts) :]:
            df = _upsert(self._rows(name, parts_to_compact), keys, df)
            key_dfs = [
                k
                for k in (keys, *(self._keys(name, part) for part in parts_to_compact))
                if k is not None
            ]
            keys = (
                reduce(DataFrame.union, key_dfs).distinct()
                if retained_parts and key_dfs
                else None
            )
        self.manifest["parts"][name] = [*retained_parts, self._write(name, df, keys)]

    def folder(self, name: str) -> str:
        """Register a new folder as ``name`` and return its path for the caller to write to, e.g. to save a model."""
        part = _Part(_new_data_path(name))
        self.manifest["parts"][name] = [part]
        return f"{self.root}/{part.folder}/content"

    def withdraw(self, name: str) -> None:
        """Remove a table or model from the manifest without deleting its files."""
        self.manifest["parts"].pop(name, None)

    def note(self, key: str, value: Any) -> None:
        """Record a small JSON metadata value, such as job progress, as part of this commit."""
        self.manifest["notes"][key] = value

    def _write(self, name: str, df: DataFrame, keys: DataFrame | None) -> _Part:
        folder = _new_data_path(name)
        path = f"{self.root}/{folder}"
        writes = [
            lambda: TableLayout(*self.manifest["layouts"].get(name, ())).write(
                df, f"{path}/content"
            )
        ]
        if keys is not None:
            writes.append(lambda: keys.write.parquet(f"{path}/keys"))
        run_concurrently(self.spark, *writes)
        return _Part(
            folder,
            None if keys is None else keys.columns,
            files.size_in_bytes(self.spark, path),
        )


def _new_data_path(name: str) -> str:
    return f"data/{name}-{uuid.uuid4().hex}"


def _upsert(
    existing_df: DataFrame, keys: DataFrame | None, updates_df: DataFrame
) -> DataFrame:
    if keys is not None:
        existing_df = existing_df.join(keys, keys.columns, "left_anti").to(
            existing_df.schema
        )
    return existing_df.unionByName(updates_df)


def _parts_to_keep(parts: list[_Part], key: list[str] | None) -> list[_Part]:
    if key and any(part.key not in (None, key) for part in parts):
        return []
    for index, part in enumerate(parts):
        if (
            sum(later_part.size for later_part in parts[index + 1 :])
            > part.size * _COMPACTION_RATIO
        ):
            return parts[:index]
    return parts
