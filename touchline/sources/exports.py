"""UTF-8 CSV exports with headers that round-trip losslessly.

An export is a directory of part files, each with a header row. Sort order is preserved across part files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.errors import MissingInputError
from touchline.functions import csv_text
from touchline.sources import csv_splits, files
from touchline.sources.store import Commit

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 1_000_000
_COMPLETION_MARKER = "_SUCCESS"


def export_name(table: str) -> str:
    """Return the store entry name for the export of ``table``. The entry's ``location`` is the latest directory."""
    return f"{table}_csv"


def write_export(
    commit: Commit, table: str, df: DataFrame, compression: str = "none"
) -> None:
    """Export ``df`` to a new directory, which replaces the previous export when the commit is published.

    Nulls are written as empty fields and empty strings as ``""``. Exports that only Spark reads can use a
    ``compression`` codec such as ``gzip``; the files are then not splittable, so each is read by a single task.
    """
    writer = df.write.options(maxRecordsPerFile=_ROWS_PER_FILE, compression=compression)
    writer.csv(commit.folder(export_name(table)), **_CSV_OPTIONS)


def has_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a fully written export or a single ``.csv`` file."""
    return files.exists(
        spark, path if path.endswith(".csv") else f"{path}/{_COMPLETION_MARKER}"
    )


def export_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from an export's header."""
    return spark.read.csv(path, **_CSV_OPTIONS).columns


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export. Actions on the result fail if a file's header or a value does not match ``schema``.

    Large files are read in splits. A shuffle is only needed if a field contains a line break.
    """
    if not has_export(spark, path):
        raise MissingInputError(f"There is no complete export at {path}.")
    # With the default nullValue, a quoted empty string would also be read as null.
    options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    if csv_splits.has_quoted_line_breaks(spark, path):
        return _parse_csv_records(
            csv_splits.whole_records(spark, path), schema, options
        )
    return spark.read.csv(path, schema, enforceSchema=False, **options)


def _parse_csv_records(
    records: DataFrame, schema: StructType, options: dict
) -> DataFrame:
    header_names = F.transform(
        csv_text.parse_header(F.col("record"), 1), lambda name: F.lower(name)
    )
    error_message = F.concat(
        F.lit("A CSV header does not conform to the schema: "), "record"
    )
    header_check = F.assert_true(
        header_names == F.lit([name.lower() for name in schema.names]), error_message
    ).isNull()
    data_records = records.filter(
        ~F.when(F.col("is_header"), header_check).otherwise(False)
    )
    # Wrap from_csv in a generator (inline) so each record is parsed once rather than once per column.
    return data_records.select(
        F.inline(F.array(F.from_csv("record", schema.toDDL(), options)))
    )
