"""Input table schemas and column lists shared across stages."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of type ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


MATCH_RESULTS = StructType(
    fields(LongType(), "match_id")
    + fields(StringType(), "league", "season")
    + fields(DateType(), "match_date")
    + fields(StringType(), "home_team", "away_team")
    + fields(IntegerType(), "fthg", "ftag")
    + fields(StringType(), "ftr")
    + fields(IntegerType(), "hthg", "htag")
    + fields(StringType(), "htr")
    + fields(IntegerType(), "home_shots", "away_shots", "hst", "ast")
    + fields(IntegerType(), "hf", "af", "hc", "ac", "hy", "ay", "hr", "ar")
)

RESULT_FEED = StructType(
    fields(LongType(), "message_id")
    + fields(TimestampType(), "sent_at")
    + MATCH_RESULTS.fields
)

UPCOMING_FIXTURES = StructType(
    fields(LongType(), "fixture_id")
    + fields(StringType(), "league", "home_team", "away_team")
)

PLAYER_STINTS = StructType(
    fields(LongType(), "stint_id")
    + fields(StringType(), "league", "season", "team", "player", "pos")
    + fields(IntegerType(), "age", "born")
    + fields(
        IntegerType(), "playing_time_mp", "playing_time_starts", "playing_time_min"
    )
    + fields(DoubleType(), "playing_time_90s")
    + fields(IntegerType(), "performance_gls", "performance_ast", "performance_pk")
    + fields(DoubleType(), "per_90_minutes_gls")
)

SEASON_FILES = StructType(
    fields(LongType(), "file_id")
    + fields(StringType(), "league", "season")
    + fields(TimestampType(), "fetched_at")
    + fields(StringType(), "body")
)

PLAYER_FILES = StructType(fields(LongType(), "file_id") + fields(StringType(), "body"))

INPUT_TABLES = {
    "match_results": MATCH_RESULTS,
    "result_feed": RESULT_FEED,
    "upcoming_fixtures": UPCOMING_FIXTURES,
    "player_stints": PLAYER_STINTS,
    "season_files": SEASON_FILES,
    "player_files": PLAYER_FILES,
}

MATCH_COLUMNS = tuple(MATCH_RESULTS.names)
MATCH_ORDER = ("match_date", "match_id")
MATCH_IDENTITY = (
    "match_id",
    "league",
    "season",
    "match_date",
    "home_team",
    "away_team",
)
TEAM_KEY = ("league", "team")
SEASON_KEY = ("league", "season")
PAIRING_KEY = ("league", "home_team", "away_team")
MATCH_LOOKUP_COLUMNS = ("match_id", *PAIRING_KEY, "match_date")
FIXTURE_COLUMNS = tuple(UPCOMING_FIXTURES.names)
LINE_KEY = ("file_id", "line_no")
VENUES = ("home", "away")

FORM_STATS = ("gf", "ga", "sot_for", "sot_against", "pts")
FORM_COLUMNS = tuple(f"form_{stat}" for stat in FORM_STATS)
FORM_FEATURES = tuple(f"{venue}_{name}" for venue in VENUES for name in FORM_COLUMNS)
MATCH_FEATURES = ("home_elo", "away_elo", "elo_diff", *FORM_FEATURES)
LEADING_FEATURES = ("home_elo", "away_elo", "home_form_pts", "away_form_pts")
