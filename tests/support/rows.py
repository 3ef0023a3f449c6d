"""Builders for small test inputs. All teams, players and results are synthetic."""

import random
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import INPUT_TABLES

OPENING_DAY = date(2025, 8, 2)
FIRST_SENT_AT = datetime(2026, 8, 3, tzinfo=UTC)


def _make_row(table, **values):
    return {**dict.fromkeys(INPUT_TABLES[table].names), **values}


def match(match_id, home="Ash", away="Birch", ftr="H", day=0, **overrides):
    defaults = {
        "league": "North",
        "season": "2526",
        "fthg": 2,
        "ftag": 1,
        "hst": 5,
        "ast": 3,
    }
    match_date = None if day is None else OPENING_DAY + timedelta(days=day)
    teams = {"home_team": home, "away_team": away}
    return _make_row(
        "match_results",
        match_id=match_id,
        match_date=match_date,
        ftr=ftr,
        **teams,
        **defaults | overrides,
    )


def make_message(message_id, match_row, hour=0):
    return {
        "message_id": message_id,
        "sent_at": FIRST_SENT_AT + timedelta(hours=hour),
        **match_row,
    }


def make_fixture(fixture_id, home, away, league="North"):
    return {
        "fixture_id": fixture_id,
        "league": league,
        "home_team": home,
        "away_team": away,
    }


def make_stint(stint_id, player, season="2425", minutes=900, **overrides):
    defaults = {
        "league": "North",
        "team": "Ash",
        "pos": "FW",
        "age": 25,
        "performance_gls": 5,
    }
    key_fields = {"stint_id": stint_id, "player": player, "season": season}
    return _make_row(
        "player_stints", **key_fields, playing_time_min=minutes, **defaults | overrides
    )


def make_season_file(file_id, body, season="2526", hour=0, league="North"):
    fetched_at = FIRST_SENT_AT + timedelta(hours=hour)
    return {
        "file_id": file_id,
        "league": league,
        "season": season,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_player_file(file_id, body):
    return {"file_id": file_id, "body": body}


def random_matches(seed, count, teams, days, first_id=0, **overrides):
    """Generate matches with IDs out of date order, null statistics, invalid rows and duplicates."""
    rng = random.Random(seed)
    match_ids = rng.sample(range(first_id, first_id + count), count)
    rows = [
        match(
            match_id,
            *rng.sample(teams, 2),
            ftr=rng.choice([*"HHHHHHDDDDAAAAA", None, "X"]),
            day=rng.choice(days),
            **{
                column: rng.choice([None, 0, 1, 2, 3, 7])
                for column in ("fthg", "ftag", "hst", "ast")
            },
            **overrides,
        )
        for match_id in match_ids
    ]
    return rows + rng.sample(rows, count // 10)


def make_two_seasons(seed, **overrides):
    """Generate two seasons of one league, enough for a train/test split. Each seed uses a disjoint ID range."""
    teams = ["Ash", "Birch", "Cedar", "Dale"]
    first_id = 200 * seed
    first_season = random_matches(
        2 * seed, 60, teams, range(30), first_id, season="2425", **overrides
    )
    return first_season + random_matches(
        2 * seed + 1, 30, teams, range(40, 60), first_id + 100, **overrides
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_input_file(data_dir, table_name, rows):
    """Append one Parquet file to an input table in ``data_dir``."""
    table = Path(data_dir) / f"{table_name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table / f"{uuid.uuid4().hex}.parquet"
    )


def read_input_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
