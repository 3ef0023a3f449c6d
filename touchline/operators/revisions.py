"""Detect source changes between successive downloads of a season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import number_rows
from touchline.schemas import MATCH_COLUMNS, MATCH_IDENTITY, SEASON_KEY
from touchline.sources.scratch import materialize

_FETCH_ORDER = ("fetched_at", "file_id")
_MATCH_KEY = ("match_date", "home_team", "away_team")
_COMPARED_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in MATCH_IDENTITY)


def diff_downloads(
    match_lines: DataFrame, files: DataFrame, order: Sequence[str] = _FETCH_ORDER
) -> DataFrame:
    """Return the matches ``added``, ``corrected`` or ``withdrawn`` in each of the usable ``files``.

    ``match_lines`` holds the files' match rows. Each file is compared with its season's previous file by ``order``.
    Matches are keyed by date and both teams (null-safe), and duplicates within a file resolve to the last line.
    A match that moves to another date is therefore reported as withdrawn and added.
    """
    versioned_files = materialize(number_rows(files, SEASON_KEY, order, "version"))
    previous_files = versioned_files.select(
        *SEASON_KEY, F.col("version") + 1, "file_id"
    ).toDF(*SEASON_KEY, "version", "previous")
    # Each file is the new side of its own comparison and the old side of the next one.
    file_pairs = versioned_files.join(
        previous_files, [*SEASON_KEY, "version"], "left"
    ).select(
        F.col("file_id").alias("current"),
        "previous",
        F.explode(F.array("file_id", "previous")).alias("file_id"),
    )

    def get_last_line(file_id_col: str) -> Column:
        return F.max(
            F.when(
                F.col("file_id") == F.col(file_id_col),
                F.struct("line_no", *_COMPARED_COLUMNS),
            )
        )

    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS),
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(changed_columns != "", "corrected")
    )
    return (
        match_lines.join(materialize(file_pairs), "file_id")
        .groupBy("current", "previous", *SEASON_KEY, *_MATCH_KEY)
        .agg(
            get_last_line("previous").alias("old"),
            get_last_line("current").alias("new"),
        )
        .select(
            F.col("current").alias("file_id"),
            change_type.alias("change_type"),
            F.coalesce(new["line_no"], old["line_no"]).alias("line_no"),
            F.col("previous").alias("previous_file_id"),
            *SEASON_KEY,
            *_MATCH_KEY,
            F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["ftr"].alias("old_ftr"),
            new["ftr"].alias("new_ftr"),
        )
        .filter(F.col("change_type").isNotNull())
    )
