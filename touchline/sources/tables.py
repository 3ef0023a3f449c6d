"""Readers for input tables, each stored as one Parquet file or folder named ``<table>.parquet``."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import MissingInputError
from touchline.schemas import INPUT_TABLES
from touchline.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the expected path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists."""
    return files.exists(spark, table_path(data_dir, name))


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise MissingInputError(
            f"The {name} table is missing: {table_path(data_dir, name)}"
        )
    return table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        _require_table_path(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's existing and new files with its declared schema."""
    # The file source treats a plain path as a folder; a glob pattern also matches a single file.
    pattern = re.sub(r"([^/]+)\Z", r"{\1}", _require_table_path(spark, data_dir, name))
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` has fewer partitions than cores, to parallelize expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
