"""Shared pytest fixtures for the Spark session and sample tables."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberline.session import BROADCAST_BYTES, ROWS_PER_TASK, get_session, settings
from emberline.sources.storage import CHECKPOINT_DIR
from emberline.sources.tables import TABLES
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This fixture reruns for each test directory that imports it, but reuses the same session.
            CHECKPOINT_DIR: str(tmp_path_factory.getbasetemp() / "shared"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to the default sample tables, which hold about 10,000 detections."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def few_tables() -> str:
    """Return the path to sample tables with a tenth of the default row count."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def many_tables() -> str:
    """Return the path to sample tables with ten times the default row count."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table except counties is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(TABLES, ()), "counties": awkward.COUNTIES},
    )


@pytest.fixture(params=["roomy", "cramped"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and with low thresholds that force the large-table code paths."""
    low_threshold_conf = {
        BROADCAST_BYTES: "0",
        ROWS_PER_TASK: "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, low_threshold_conf if request.param == "cramped" else {}):
        yield


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[tuple]]:
    """Return a function that lists the args of each library log message starting with a given prefix."""
    caplog.set_level(logging.INFO, "emberline")
    return lambda prefix: [
        record.args for record in caplog.records if str(record.msg).startswith(prefix)
    ]
