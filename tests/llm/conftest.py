import random

import pytest

from touchline.llm.salting import MIN_SALT_ROWS_SETTING
from touchline.llm.tiles import CELL_BYTES_SETTING


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="package", autouse=True)
def small_salts(spark):
    """Lower the salting threshold so that hot keys are salted even in small test tables."""
    spark.conf.set(MIN_SALT_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SALT_ROWS_SETTING)


@pytest.fixture
def small_cells(spark):
    """Lower the cell size limit so that a few dozen rows span multiple cells."""
    spark.conf.set(CELL_BYTES_SETTING, "40000")
    yield
    spark.conf.unset(CELL_BYTES_SETTING)
