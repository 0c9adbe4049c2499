"""Shared fixtures: the Spark session and the catalogues used by end-to-end job tests.

Tests run against a generated edge-case catalogue by default. Set ``TEST_CATALOGUES`` to use folders
under ``TEST_DATA_DIR`` instead, e.g. ``TEST_CATALOGUES="sf0.001 sf0.01"``.
Set ``TEST_SPARK_SETTINGS`` to pass additional ``name=value`` Spark configs to the session.
"""

import os
from pathlib import Path

import pytest

from reelindex.session import build_session
from tests.odd_catalogue import generate_edge_case_tables
from tests.support import Catalogue, write_tables

BUILT = "built"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead isn't amortized over hundreds of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **dict(
                setting.split("=", 1)
                for setting in os.environ.get("TEST_SPARK_SETTINGS", "").split()
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_CATALOGUES", BUILT).split()
)
def catalogue(request, tmp_path_factory, test_data):
    if request.param == BUILT:
        return write_tables(
            tmp_path_factory.mktemp("odd-catalogue"), generate_edge_case_tables()
        )
    return Catalogue(test_data / request.param)
