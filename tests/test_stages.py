import logging
from collections import Counter
from dataclasses import replace

import pytest
from tests.support.compare import run_named_query
from tests.support.rows import (
    make_fixture,
    make_input_df,
    make_two_seasons,
)
from touchline import cli
from touchline.plans.shared import unique_database_name


def get_started_stages(caplog):
    stages = [
        record.args[0]
        for record in caplog.records
        if record.msg.startswith("Running stage")
    ]
    caplog.clear()
    return stages


def held_out_players(stints):
    minutes = Counter()
    for row in stints:
        minutes[row["player"], row["season"]] += row["playing_time_min"] or 0
    players_with_age = {
        row["player"]
        for row in stints
        if row["season"] == "2425" and row["age"] is not None
    } - {None}
    return {
        player
        for player in players_with_age
        if min(minutes[player, "2425"], minutes[player, "2526"]) >= 450
    }


def test_run_reports_missing_input_table_and_missing_column(
    spark, store, tmp_path, capsys
):
    location_args = [
        "--input",
        str(tmp_path),
        "--output",
        store.root,
        "--database",
        unique_database_name(),
    ]
    command = ["run", "--from-tables", *location_args]
    assert cli.main(command) == 1
    assert "match_results table is missing" in capsys.readouterr().err
    make_input_df(spark, "match_results", make_two_seasons(1)).drop(
        "hst"
    ).write.parquet(str(tmp_path / "match_results.parquet"))
    assert cli.main(command) == 1
    assert "lacks the columns hst" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        ("collect-matches", "season_files"),
        ("build-features", "matches"),
        ("train", "features"),
        ("project-players", "players"),
        ("report", "SQL tables"),
    ],
)
def test_single_stage_run_reports_missing_dependency(
    store, tmp_path, capsys, stage, missing
):
    location_args = [
        "--input",
        str(tmp_path),
        "--output",
        store.root,
        "--database",
        unique_database_name(),
    ]
    assert cli.main(["run", "--stage", stage, *location_args]) == 1
    assert missing in capsys.readouterr().err
