"""Tests for CSV exports, using synthetic edge-case strings and malformed files."""

import csv
import shutil
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, records
from tests.support.rows import make_fixture, make_input_df, match
from tests.support.spark import disable_partition_coalescing, override_conf
from touchline.errors import MissingInputError
from touchline.schemas import MATCH_RESULTS, UPCOMING_FIXTURES
from touchline.sources.exports import export_name, read_export, write_export
from touchline.sources.landed import read_input


@pytest.fixture
def read(spark):
    """Yield an export reader that uses input splits of at most 20 KB."""
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        yield partial(read_export, spark)


@pytest.mark.parametrize("name", ["Ash", 'Old\n"Quay"\r\n\n2,North'])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, name):
    rows = [
        make_fixture(i, name * (1 + 900 * (i == 700)), f"Team {i}") for i in range(2000)
    ]
    with open(tmp_path / "fixtures.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [UPCOMING_FIXTURES.names, *(row.values() for row in rows)]
        )
    with override_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "5k"}
    ), disable_partition_coalescing(spark):
        actual_df = read_export(spark, file.name, UPCOMING_FIXTURES)
        assert actual_df.select(F.spark_partition_id()).distinct().count() > 4
        assert_same_rows(actual_df, rows)


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_special_characters_round_trip_and_second_export_replaces_first(
    spark, store, read, line_breaks
):
    tokens = [
        "",
        " ",
        "a",
        ",",
        '"',
        "'",
        "\\",
        *line_breaks,
        "\t",
        "#",
        "\ufeff",
        "e\u0301",
        "null",
        "\0",
    ]
    texts = [None, *("".join(parts) for parts in product(tokens, repeat=3))]
    rows = [
        match(i, text, texts[-i], season="0001", day=i or None)
        for i, text in enumerate(texts)
    ]
    for export_rows in ([match(-1)], rows * 2):
        with store.commit() as commit:
            write_export(
                commit, "matches", make_input_df(spark, "match_results", export_rows)
            )
    assert_same_rows(
        read(store.location(export_name("matches")), MATCH_RESULTS), rows * 2
    )


@pytest.mark.parametrize("name", ["Elm", "E\r\nlm"])
def test_accepts_byte_order_mark_and_crlf(read, tmp_path, name):
    path = tmp_path / "fixtures.csv"
    path.write_bytes(
        f'\ufefffixture_id,league,home_team,away_team\r\n1,North,Nott\'m Ash,"{name}"\r\n'.encode()
    )
    assert records(read(str(path), UPCOMING_FIXTURES)) == [
        make_fixture(1, "Nott'm Ash", name)
    ]


@pytest.mark.parametrize(
    "header", ["fixture_id,league,away_team,home_team", "fixture_id,league,home_team"]
)
@pytest.mark.parametrize("name", ["Elm", '"E\nlm"'])
def test_rejects_header_that_does_not_match_schema(read, tmp_path, header, name):
    path = tmp_path / "fixtures.csv"
    path.write_text(f"{header}\n1,North,Ash,{name}\n")
    with pytest.raises(Exception, match="CSV header"):
        read(str(path), UPCOMING_FIXTURES).collect()


def test_stray_quotes_raise_instead_of_silently_dropping_rows(read, tmp_path):
    path = tmp_path / "fixtures.csv"
    path.write_text(
        'fixture_id,league,home_team,away_team\n1,North,Ash,El"m\n2,North,Fir,Oak\n3,North,Ye"w,Ash\n'
    )
    with pytest.raises(Exception, match="stray quote"):
        read(str(path), UPCOMING_FIXTURES).collect()


@pytest.mark.parametrize("name", ["upcoming_fixtures", "upcoming_fixtures.csv"])
@pytest.mark.parametrize(
    "rows", [[], [make_fixture(1, "", None), make_fixture(2, "A\nsh", " Elm ")]]
)
def test_export_can_be_read_as_input_table(spark, store, tmp_path, name, rows):
    with store.commit() as commit:
        write_export(
            commit, "fixtures", make_input_df(spark, "upcoming_fixtures", rows)
        )
    shutil.copytree(
        store.location(export_name("fixtures")).removeprefix("file:"), tmp_path / name
    )
    assert_same_rows(read_input(spark, str(tmp_path), "upcoming_fixtures"), rows)


def test_incomplete_export_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("fixture_id,league,home_team,away_team\n")
    with pytest.raises(MissingInputError):
        read_export(spark, str(tmp_path), UPCOMING_FIXTURES)


def test_previous_export_stays_current_on_failure_and_readable_after_replacement(
    spark, store
):
    def export(df):
        with store.commit() as commit:
            write_export(commit, "numbers", df)

    export(spark.range(3))
    previous_path = store.location(export_name("numbers"))
    with pytest.raises(Exception, match="simulated stop"):
        export(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('simulated stop')) AS id"
            )
        )
    assert store.location(export_name("numbers")) == previous_path
    export(spark.range(5))
    assert store.location(export_name("numbers")) != previous_path
    assert read_export(spark, previous_path, spark.range(0).schema).count() == 3
