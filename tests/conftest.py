import os

import pytest

from fillgauge.session import build_session
from fillgauge.sources.schemas import EXECUTIONS_WEEK3, MARKETDATA_WEEK3
from tests.awkward_tables import write_edge_case_tables, write_table


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving, to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Ten days of realistic trades and quotes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """The same date range as ``sample_dir`` with ten times the rows, enough for model tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small, dense edge-case tables with frequent ties, gaps, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """An empty table for every input schema."""
    folder = tmp_path_factory.mktemp("empty")
    for schema in (EXECUTIONS_WEEK3, MARKETDATA_WEEK3):
        write_table(folder, schema, [])
    return write_edge_case_tables(folder, keep_rows=False)
