from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortwatch import limits
from cohortwatch.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import session_settings


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("cohortwatch-tests", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a dataset with 120 labelled students."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset with 1,200 labelled students, enough to measure model accuracy."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(
    params=["whole groups", "split groups", "split groups, nothing broadcast"]
)
def any_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default size limits and with low limits that force large-data plans."""
    settings = {}
    if "split" in request.param:
        settings[limits.GROUP_ROWS] = 16
    if "nothing broadcast" in request.param:
        settings[limits.BROADCAST_ROWS] = 0
    with session_settings(spark, settings):
        yield
