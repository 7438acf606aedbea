"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from kerbline.session import build_session
from tests.support import override_spark_conf


def pytest_addoption(parser):
    parser.addoption(
        "--dataset", default="sf0.01", help="folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # A large, fractional UTC offset with DST: no result may depend on the session zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Limit UI history, or the session's thousands of small jobs would fill the heap.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that a few rows trigger skew handling."""
    with override_spark_conf(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request):
    """Run a test both with and without hot-key slicing."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
