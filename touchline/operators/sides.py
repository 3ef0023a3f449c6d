"""Unpivot matches into one row per team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import points
from touchline.schemas import VENUES

HomeAndAway = tuple[str | Column, str | Column]


def unpivot_by_venue(
    matches: DataFrame, keep: Sequence[str], **values: HomeAndAway
) -> DataFrame:
    """Unpivot each match into two rows in a single scan, with the ``keep`` columns, ``venue`` and ``values``.

    Each value is a ``(home, away)`` pair of column names or expressions.
    """
    is_home = F.col("venue") == "home"

    def select_by_venue(pair: HomeAndAway) -> Column:
        home, away = (
            F.col(value) if isinstance(value, str) else value for value in pair
        )
        return F.when(is_home, home).otherwise(away)

    return matches.withColumn("venue", F.explode(F.lit(list(VENUES)))).select(
        *keep,
        "venue",
        *(select_by_venue(pair).alias(name) for name, pair in values.items())
    )


def unpivot_by_team(
    matches: DataFrame, keep: Sequence[str], **values: HomeAndAway
) -> DataFrame:
    """Like ``unpivot_by_venue``, with ``team`` as the first value column."""
    return unpivot_by_venue(matches, keep, team=("home_team", "away_team"), **values)


def form_stat_columns() -> dict[str, HomeAndAway]:
    """Return ``(home, away)`` column pairs for goals and shots on target (for and against) and points."""
    return {
        "gf": ("fthg", "ftag"),
        "ga": ("ftag", "fthg"),
        "sot_for": ("hst", "ast"),
        "sot_against": ("ast", "hst"),
        "pts": (points("home"), points("away")),
    }


def team_log(
    matches: DataFrame, keep: Sequence[str] = ("match_id", "league", "match_date")
) -> DataFrame:
    """Return one row per match and team, with the statistics used to compute form."""
    return unpivot_by_team(matches, keep, **form_stat_columns())


def teams(matches: DataFrame) -> DataFrame:
    """Return the distinct ``league`` and ``team`` pairs across home and away teams."""
    return unpivot_by_team(matches, ["league"]).select("league", "team").distinct()
