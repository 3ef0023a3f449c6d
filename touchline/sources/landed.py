"""Readers for input tables stored as Parquet, CSV with a header, or folders of raw CSV downloads.

    <table>.parquet, <table>.csv or an export in <table>/
    season_files/<league>/<season>.csv
    player_files/**/*.csv
    upcoming_fixtures/<league>.csv        with header HomeTeam,AwayTeam

A league or season that is not a valid file name is percent-encoded as ``league=<name>`` or ``season=<name>``.
A folder name ending in ``%`` continues in the next path segment, so names can be of any length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.errors import MissingColumnError, MissingInputError
from touchline.functions import csv_text
from touchline.operators.cleaning import require_unique
from touchline.operators.ordered import number_rows_in_slices
from touchline.schemas import INPUT_TABLES, PAIRING_KEY, SEASON_KEY
from touchline.sources import exports, files, tables

_DOWNLOADABLE_INPUTS = ("season_files", "player_files", "upcoming_fixtures")


def has_input(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether the input exists in any supported format."""
    return files.exists(spark, _input_location(spark, input_dir, name))


def find_download_folder(spark: SparkSession, input_dir: str, name: str) -> str | None:
    """Return the input's folder of raw downloads, or None if it is not stored that way."""
    folder = f"{input_dir}/{name}"
    is_raw = (
        name in _DOWNLOADABLE_INPUTS
        and files.exists(spark, folder)
        and not exports.has_export(spark, folder)
    )
    return folder if is_raw else None


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the input ``name`` with its declared columns, ignoring source column order and extra columns.

    Raw downloads are assigned IDs in path order, so the IDs are not stable across reads.
    """
    if not (folder := find_download_folder(spark, input_dir, name)):
        return _read_table(spark, input_dir, name)
    csv_files = _read_binary_files(spark, folder, "*.csv").select(
        "path",
        *_league_season_columns(F.col("path")),
        F.col("modificationTime").alias("fetched_at"),
        _decode_body(),
    )
    transform = _parse_fixtures if name == "upcoming_fixtures" else _assign_file_ids
    return transform(csv_files).select(INPUT_TABLES[name].names)


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the league, season, body, size, checksum and fetch time of each season file, including empty ones."""
    if not files.exists(spark, folder):
        raise MissingInputError(f"The folder of season files is missing: {folder}")
    files_df = _read_binary_files(spark, folder, "*.csv")
    # The scan skips empty files, but Spark's file listing still includes them.
    uris_df = tables.create_small_df(
        spark, [(uri,) for uri in files_df.inputFiles()], "address string"
    )
    seasons_df = uris_df.select(*_league_season_columns(_url_decode(F.col("address"))))
    require_unique(seasons_df, SEASON_KEY, folder)
    non_empty_df = files_df.select(
        *_league_season_columns(F.col("path")),
        "content",
        F.col("modificationTime").alias("fetched_at"),
    )
    empty_df = seasons_df.join(non_empty_df, list(SEASON_KEY), "left_anti").withColumn(
        "content", F.lit(b"")
    )
    metadata_cols = [
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    ]
    return non_empty_df.unionByName(empty_df, allowMissingColumns=True).select(
        *SEASON_KEY, _decode_body(), *metadata_cols, "fetched_at"
    )


def fingerprint_input(spark: SparkSession, input_dir: str, name: str) -> int | None:
    """Hash the input's file metadata to detect changes without reading content. Return None if it is missing."""
    if not has_input(spark, input_dir, name):
        return None
    files_df = _read_binary_files(spark, _input_location(spark, input_dir, name), "*")
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _input_location(spark: SparkSession, input_dir: str, name: str) -> str:
    csv_paths = (
        path
        for path in (f"{input_dir}/{name}.csv", f"{input_dir}/{name}")
        if exports.has_export(spark, path)
    )
    parquet_path = tables.table_path(input_dir, name)
    table_path = (
        parquet_path
        if tables.has_table(spark, input_dir, name)
        else next(csv_paths, parquet_path)
    )
    return find_download_folder(spark, input_dir, name) or table_path


def _read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    location = _input_location(spark, input_dir, name)
    schema = INPUT_TABLES[name]
    if location == tables.table_path(input_dir, name):
        df, source_columns = (
            tables.read_table(spark, input_dir, name),
            spark.read.parquet(location).columns,
        )
    else:
        source_columns = exports.export_columns(spark, location)
        fields_by_name = {field.name: field for field in schema}
        source_fields = [
            fields_by_name.get(column.lower(), StructField(column, StringType()))
            for column in source_columns
        ]
        df = exports.read_export(
            spark, location, StructType(source_fields or schema.fields)
        )
    if missing := [
        column
        for column in schema.names
        if column not in map(str.lower, source_columns)
    ]:
        raise MissingColumnError(
            f"The {name} table lacks the columns {', '.join(missing)}: {location}"
        )
    return df.select(schema.names)


def _read_binary_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        location
    )


def _league_season_columns(path: Column) -> list[Column]:
    """Extract ``league`` from a file's parent folder and ``season`` from its stem."""
    normalized_path = F.when(
        path.contains("/league="), F.replace(path, F.lit("%/"))
    ).otherwise(path)
    segments = F.split(F.regexp_replace(normalized_path, r"\.csv\z", ""), "/")
    columns = []
    for index, key in zip((-2, -1), SEASON_KEY):
        segment = F.element_at(segments, index)
        decoded = F.when(
            segment.startswith(f"{key}="),
            _url_decode(F.substr(segment, F.lit(len(key) + 2))),
        )
        columns.append(F.coalesce(decoded, segment).alias(key))
    return columns


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _decode_body() -> Column:
    text = F.col("content").cast("string")
    return (
        F.when(F.is_valid_utf8(text), text)
        .otherwise(F.decode("content", "ISO-8859-1"))
        .alias("body")
    )


def _assign_file_ids(csv_files: DataFrame) -> DataFrame:
    """Assign ``file_id`` in path order, which determines a player's first and last stints."""
    return number_rows_in_slices(csv_files, [], ["path"], "file_id")


def _parse_fixtures(csv_files: DataFrame) -> DataFrame:
    csv_files = csv_files.withColumnRenamed("season", "stem")
    header = csv_text.parse_header(F.col("body"), 1)
    positions = F.array(
        *(csv_text.header_index(header, name) for name in ("HomeTeam", "AwayTeam"))
    )
    fixtures_df = (
        csv_text.records(csv_files.withColumn("positions", positions), "stem")
        .filter((F.col("line_no") > 1) & ~F.col("is_blank"))
        .select(
            "line_no",
            "stem",
            *(csv_text.parse_text(F.get("fields", index)) for index in (0, 1)),
        )
        .toDF("line_no", *PAIRING_KEY)
    )
    return number_rows_in_slices(fixtures_df, [], ["league", "line_no"], "fixture_id")
