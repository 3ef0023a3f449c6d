import os
from pathlib import Path

import pytest

from tests.support import odd_rows
from tests.support.rows import write_input_file, read_input_rows
from tests.support.spark import create_local_session
from touchline.operators.skew import GROUP_LIMIT_SETTING
from touchline.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended to each."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in odd_rows.TABLES.items():
        write_input_file(input_dir, table_name, read_input_rows(data_dir, table_name))
        write_input_file(input_dir, table_name, rows)
    return str(input_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def limit_groups_to(spark):
    """Yield a function that lowers the maximum group size for a single task, for the rest of the test."""
    yield lambda max_rows: spark.conf.set(GROUP_LIMIT_SETTING, str(max_rows))
    spark.conf.unset(GROUP_LIMIT_SETTING)
