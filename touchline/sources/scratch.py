"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import MissingInputError
from touchline.session import (
    limit_rows_per_split,
    eager_shuffle_cleanup,
    disable_arrow_byte_limit,
)
from touchline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if folder:
        return folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the active ``scratch_scope`` (or else the application) exits."""
    if scope_folder := _current_scope.get():
        return files.make_unique_folder(spark, scope_folder)
    return files.make_unique_folder(spark, _shared_folder(spark), remove_at_exit=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running jobs do not accumulate them."""
    with files.temporary_folder(spark, _shared_folder(spark)) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def job_scope(spark: SparkSession, *tables: DataFrame) -> Iterator[None]:
    """Clean up shuffle files after each action and scratch tables on exit. Results must be written elsewhere.

    Any ``tables`` are counted, and the largest row count sizes input splits through ``limit_rows_per_split``.
    """
    with scratch_scope(spark), eager_shuffle_cleanup(spark), disable_arrow_byte_limit(
        spark
    ):
        with (
            limit_rows_per_split(spark, max(table.count() for table in tables))
            if tables
            else nullcontext()
        ):
            yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), partition_by
    )


def materialize_with_cleanup(
    table: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``transform(table)`` and clean up its intermediate scratch tables and shuffle files."""
    folder = create_scratch_folder(table.sparkSession)
    with job_scope(table.sparkSession, table):
        return _write_and_reload(transform(table), folder)


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with disable_arrow_byte_limit(spark):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
