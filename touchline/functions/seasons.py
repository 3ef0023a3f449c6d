"""Season codes and calendar periods. The code ``2526`` means 2025/26."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_SEASON = "2526"
CURRENT_SEASON = "2627"

_SECONDS_PER_DAY = 86_400


def next_season(season: Column) -> Column:
    """Return the next season code (``1920`` gives ``2021``), or null if the input is not four digits."""

    def next_year(start_pos: int) -> Column:
        return (F.substring(season, start_pos, 2).try_cast("int") + 1) % 100

    return F.when(
        season.rlike(r"\A[0-9]{4}\z"),
        F.format_string("%02d%02d", next_year(1), next_year(3)),
    )


def football_year(date_col: Column) -> Column:
    """Return the start year of the July-to-June period containing ``date_col``."""
    return F.year(date_col) - (F.month(date_col) < 7).cast("int")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_date(timestamp_col: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
