"""Corpus table readers and helpers shared by all operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize
from touchline.sources.tables import table_path

# Limit off-heap memory: texts are buffered in every Arrow batch sent to Python and in every parallel read.
MEMORY_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "parquet.hadoop.vectored.io.enabled": "false",
}
# Shuffle files are about as large as the corpus and are no longer needed once the result is materialized.
_STEP_CONF = {
    **MEMORY_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def apply_step_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit memory use and enable early shuffle cleanup, restoring the session config on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in _STEP_CONF}
    try:
        for name, value in _STEP_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with bounded memory, and clean up its shuffle files."""
    with apply_step_conf(df.sparkSession):
        return materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitized_text() -> Column:
    """Return ``text`` with the replacement character in place of invalid UTF-8, so that Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``. Rows with a null key are all kept.

    Only the keys are shuffled unless a duplicate is found.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    window = Window.partitionBy(F.col("row")[key]).orderBy(
        F.col("row")[order_col].desc(), F.to_json("row")
    )
    ranked_df = non_null_df.select(F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(window)
    )
    return (
        ranked_df.filter(F.col("place") == 1)
        .select("row.*")
        .union(df.filter(F.col(key).isNull()))
    )
