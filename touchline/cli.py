"""Command-line interface for running pipeline stages and streaming jobs and inspecting their output."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import TouchlineError
from touchline.jobs import downloads, matchweek, stages, team_history
from touchline.jobs.catalog import migrate_players, open_catalog
from touchline.jobs.history import collected_history
from touchline.jobs.names import under_known_names
from touchline.jobs.predictions import (
    project_running_season,
    project_season,
    weigh_fixtures,
)
from touchline.jobs.reporting import log
from touchline.jobs.reports import ReportSettings
from touchline.jobs.settings import FeatureSettings, PlayerSettings
from touchline.operators.name_matching import suggest_names
from touchline.schemas import VENUES
from touchline.session import build_session
from touchline.sources import landed
from touchline.sources.exports import export_name
from touchline.sources.store import TableStore
from touchline.streaming.launch import STREAM_JOBS, launch_job

_SETTINGS_CLASSES = {
    "report_settings": ReportSettings,
    "feature_settings": FeatureSettings,
    "player_settings": PlayerSettings,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    store = TableStore(
        SparkSession.getActiveSession() or build_session(), options.output
    )
    try:
        options.action(store, options)
    except TouchlineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of stored tables, models and exports"
    )
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    input_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    input_parser.add_argument(
        "--input", required=True, help="folder of input tables, downloads and fixtures"
    )
    database_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    database_parser.add_argument(
        "--database", default=stages.DEFAULT_DATABASE, help="database of the SQL tables"
    )

    run = subparsers.add_parser(
        "run", parents=[database_parser], help="run all unfinished stages, or one"
    )
    run.add_argument(
        "--stage", choices=stages.STAGES, help="run only this stage, even if finished"
    )
    run.add_argument(
        "--from-tables",
        action="store_true",
        help="start from match_results and player_stints",
    )
    run.add_argument(
        "--tune-ratings",
        action="store_true",
        help="rate each league by the rule that predicts it best",
    )
    run.add_argument(
        "--correct-names",
        action="store_true",
        help="merge team aliases and correct mistyped fixtures",
    )
    _add_settings_arguments(run, *_SETTINGS_CLASSES)
    run.set_defaults(action=_cmd_run)

    update = subparsers.add_parser(
        "update",
        parents=[database_parser],
        help="take in the feed, retrain and predict",
    )
    _add_settings_arguments(update, "feature_settings")
    update.set_defaults(action=_cmd_update)

    migrate = subparsers.add_parser(
        "migrate-players",
        parents=[database_parser],
        help="load player exports as the SQL table",
    )
    migrate.set_defaults(action=_cmd_migrate_players)

    outlook = subparsers.add_parser(
        "outlook",
        parents=[input_parser],
        help="project final tables with the saved model",
    )
    outlook.set_defaults(action=_cmd_outlook)

    stakes = subparsers.add_parser(
        "stakes",
        parents=[input_parser],
        help="list the fixtures on which titles hang most",
    )
    stakes.set_defaults(action=_cmd_stakes)
    for subparser in (outlook, stakes):
        subparser.add_argument(
            "--running",
            action="store_true",
            help="start from the points earned by the last update",
        )

    changes = subparsers.add_parser(
        "changes",
        parents=[output_parser],
        help="list what each registered download changed",
    )
    changes.set_defaults(action=_cmd_changes)

    withdraw = subparsers.add_parser(
        "withdraw",
        parents=[output_parser],
        help="take downloads back and restore earlier ones",
    )
    withdraw.add_argument("download_ids", nargs="+", type=int, metavar="download_id")
    withdraw.set_defaults(action=_cmd_withdraw)

    check_names = subparsers.add_parser(
        "check-names",
        parents=[input_parser],
        help="suggest spellings for unseen fixture teams",
    )
    check_names.set_defaults(action=_cmd_check_names)

    team = subparsers.add_parser(
        "team", parents=[output_parser], help="print all stored matches of one team"
    )
    team.add_argument("league")
    team.add_argument("team")
    team.add_argument("--venue", choices=VENUES)
    team.set_defaults(action=_team)

    stream = subparsers.add_parser(
        "stream", parents=[output_parser], help="keep a table current as input arrives"
    )
    stream.add_argument("table", choices=STREAM_JOBS)
    stream.add_argument("--input", required=True, help="folder of Parquet input tables")
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it, stop once the present input is in",
    )
    stream.set_defaults(action=_cmd_stream)

    sql = subparsers.add_parser(
        "sql", parents=[output_parser], help="print the result of a SQL query"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_cmd_sql)

    show = subparsers.add_parser(
        "show", parents=[output_parser], help="print a stored table or report"
    )
    show.add_argument("table")
    show.set_defaults(action=_cmd_show)

    locate = subparsers.add_parser(
        "locate",
        parents=[output_parser],
        help="print the folder of a table's current CSV export",
    )
    locate.add_argument("table")
    locate.set_defaults(action=_cmd_locate)

    for subparser in (
        update,
        migrate,
        outlook,
        stakes,
        changes,
        check_names,
        team,
        sql,
        show,
    ):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print (50)"
        )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser, *group_names: str) -> None:
    for group_name in group_names:
        group = parser.add_argument_group(
            group_name.replace("_", " "), _SETTINGS_CLASSES[group_name].__doc__
        )
        for setting in fields(_SETTINGS_CLASSES[group_name]):
            flag = f"--{setting.name.replace('_', '-')}"
            default = setting.default
            group.add_argument(
                flag, type=setting.type, default=default, help=f"default: {default}"
            )


def _parse_settings(settings_cls: type, options: argparse.Namespace) -> object:
    return settings_cls(
        *(getattr(options, setting.name) for setting in fields(settings_cls))
    )


def _cmd_run(store: TableStore, options: argparse.Namespace) -> None:
    run_kwargs = {
        name: _parse_settings(settings_cls, options)
        for name, settings_cls in _SETTINGS_CLASSES.items()
    }
    run_kwargs |= {
        name: getattr(options, name)
        for name in ("from_tables", "tune_ratings", "correct_names")
    }
    run = stages.Run(options.input, store, options.database, **run_kwargs)
    if options.stage:
        stages.run_stage(run, options.stage)
    else:
        stages.run_all(run, stages.ALL_OUTPUTS).show(truncate=False)


def _cmd_update(store: TableStore, options: argparse.Namespace) -> None:
    run = stages.Run(
        options.input,
        store,
        options.database,
        feature_settings=_parse_settings(FeatureSettings, options),
    )
    matchweek.run_update(run).show(options.rows, truncate=False)


def _cmd_migrate_players(store: TableStore, options: argparse.Namespace) -> None:
    player_files_df = landed.read_input(store.spark, options.input, "player_files")
    migrate_players(store, player_files_df, options.database).show(
        options.rows, truncate=False
    )


def _load_fixtures(store: TableStore, options: argparse.Namespace) -> DataFrame:
    return under_known_names(
        store, landed.read_input(store.spark, options.input, "upcoming_fixtures")
    )


def _cmd_outlook(store: TableStore, options: argparse.Namespace) -> None:
    fixtures_df = _load_fixtures(store, options)
    if options.running:
        outlook_df = project_running_season(
            store, fixtures_df, matchweek.played_so_far(store)
        )
    else:
        outlook_df = project_season(store, fixtures_df)
    outlook_df.orderBy("league", outlook_df["expected_points"].desc()).show(
        options.rows, truncate=False
    )


def _cmd_stakes(store: TableStore, options: argparse.Namespace) -> None:
    played_df = matchweek.played_so_far(store) if options.running else None
    stakes_df = weigh_fixtures(store, _load_fixtures(store, options), played_df)
    sort_cols = [stakes_df["first_swing"].desc(), "league", "team", "opponent", "venue"]
    stakes_df.orderBy(*sort_cols).show(options.rows, truncate=False)


def _cmd_changes(store: TableStore, options: argparse.Namespace) -> None:
    changes_df = downloads.log_changes(store)
    changes_df.orderBy(changes_df["file_id"].desc(), "change_type", "line_no").show(
        options.rows, truncate=False
    )


def _cmd_withdraw(store: TableStore, options: argparse.Namespace) -> None:
    downloads.withdraw_downloads(store, options.download_ids)


def _cmd_check_names(store: TableStore, options: argparse.Namespace) -> None:
    fixtures_df = landed.read_input(store.spark, options.input, "upcoming_fixtures")
    suggest_names(fixtures_df, collected_history(store)).orderBy("league", "team").show(
        options.rows, truncate=False
    )


def _team(store: TableStore, options: argparse.Namespace) -> None:
    team_history.keep_current(store)
    matches_df = team_history.team_history(
        store, options.league, options.team, options.venue
    )
    matches_df.orderBy("match_date", "match_id").show(options.rows, truncate=False)


def _cmd_stream(store: TableStore, options: argparse.Namespace) -> None:
    launch_job(options.table, store, options.input, options.every).awaitTermination()


def _cmd_sql(store: TableStore, options: argparse.Namespace) -> None:
    open_catalog(store).sql(options.statement).show(options.rows, truncate=False)


def _cmd_show(store: TableStore, options: argparse.Namespace) -> None:
    store.read(options.table).show(options.rows, truncate=False)


def _cmd_locate(store: TableStore, options: argparse.Namespace) -> None:
    print(store.location(export_name(options.table)))
