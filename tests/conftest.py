"""A local Spark session for the tests, and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return folder.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    # No shared folder is configured in tests, so the session gets its own.
    checkpoints = tempfile.mkdtemp(prefix="backshelf-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("backshelf-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
