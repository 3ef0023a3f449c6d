"""League tables, the standard reports and the SQL tables they run on."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.concurrency import run_concurrently
from touchline.jobs import catalog
from touchline.jobs import reports as report_jobs
from touchline.jobs.dashboard import RATINGS_HEADERS, under_headers
from touchline.operators import features, ratings, reports
from touchline.plans.shared import unique_database_name
from touchline.sources.exports import write_export
from touchline.sources.player_files import STINT_NAMES
from touchline.sources.scratch import materialize
from touchline.sources.sql import NamedTables
from touchline.sources.store import Commit, TableStore
from touchline.sources.tables import read_table, ensure_parallelism

# Rank over each league's distinct point totals so that no single task has to process all of a league's teams.
FULL_ALL_TIME_TABLE_SQL = """
    WITH totals AS (
        SELECT league, team, count(*) AS played,
               sum(CASE ftr WHEN winning_code THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS points,
               sum(scored) - sum(conceded) AS goal_diff
        FROM matches
        LATERAL VIEW stack(2, home_team, 'H', fthg, ftag, away_team, 'A', ftag, fthg)
            AS team, winning_code, scored, conceded
        WHERE ftr IS NOT NULL AND team IS NOT NULL
        GROUP BY league, team
        HAVING played >= 100
    ),
    ranks AS (
        SELECT league, points,
               1 + sum(count(*)) OVER (PARTITION BY league ORDER BY points DESC) - count(*)
                   AS table_rank
        FROM totals
        GROUP BY league, points
    )
    SELECT league, team, table_rank, points, goal_diff,
           ((200 * points + played) DIV (2 * played)) / 100 AS pts_per_game
    FROM totals JOIN ranks USING (league, points)
"""


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home win, draw and away win rates for each league's latest six seasons."""
    return reports.home_advantage_by_season(
        read_table(spark, data_dir, "match_results")
    )


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's all-time top ten among teams with at least 100 matches."""
    return reports.all_time_table(read_table(spark, data_dir, "match_results"))


def ratings_vs_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's ten highest-rated teams of last season, with the points they earned."""
    matches = read_table(spark, data_dir, "match_results")
    return reports.ratings_vs_points(ratings.build_team_ratings(matches), matches)


def top_goalscorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's ten highest-scoring player stints."""
    return reports.top_goalscorers(read_table(spark, data_dir, "player_stints"))


def best_home_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's eight highest-scoring home teams of last season."""
    return reports.best_home_attacks(read_table(spark, data_dir, "match_results"))


def season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full points table for every league and season."""
    return reports.season_points(read_table(spark, data_dir, "match_results"))


def catalog_sql_query(
    spark: SparkSession, data_dir: str, statement: str = FULL_ALL_TIME_TABLE_SQL
) -> DataFrame:
    """Run a SQL query against ``matches``. The default query returns the full all-time table."""
    return NamedTables(
        spark, {"matches": read_table(spark, data_dir, "match_results")}
    ).sql(statement)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard reports in one job and return each report's status and row count."""
    matches = read_table(spark, data_dir, "match_results")
    players = read_table(spark, data_dir, "player_stints")
    team_ratings = under_headers(ratings.build_team_ratings(matches), RATINGS_HEADERS)
    tables = NamedTables(
        spark, {"matches": matches, "players": players, "team_ratings": team_ratings}
    )
    return report_jobs.run_reports(TableStore.scratch(spark), tables)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every dataset that does not require a model, load the exports and list the resulting SQL tables."""
    store = TableStore.scratch(spark)
    matches = read_table(spark, data_dir, "match_results")
    stints = read_table(spark, data_dir, "player_stints")
    state = materialize(features.prematch_state(matches))
    source_column_names = {name: header.lower() for header, name in STINT_NAMES.items()}
    builders = {
        "matches": lambda: ensure_parallelism(matches, "match_id"),
        "features": lambda: features.select_training_rows(state),
        "players": lambda: stints.withColumnsRenamed(source_column_names),
        "team_ratings": lambda: under_headers(
            ratings.rank_teams(ratings.team_state_from_rated(state)), RATINGS_HEADERS
        ),
    }

    def export_table(commit: Commit, name: str) -> StructType:
        df = builders[name]()
        write_export(commit, name, df, compression="gzip")
        return df.schema

    with store.commit() as commit:
        schemas = run_concurrently(
            spark, *(partial(export_table, commit, name) for name in builders)
        )
    return catalog.build_catalog(
        store, dict(zip(builders, schemas)), unique_database_name()
    )


def migrate_player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the player stints SQL table with the player exports and report the schema changes per column."""
    store = TableStore.scratch(spark)
    database = unique_database_name()
    catalog.replace_tables(
        store, {"players": read_table(spark, data_dir, "player_stints")}, database
    )
    return catalog.migrate_players(
        store, read_table(spark, data_dir, "player_files"), database
    )
