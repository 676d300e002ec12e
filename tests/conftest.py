"""Shared fixtures: one local Spark session for the whole run, and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR (required)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    try:
        session.sparkContext.setCheckpointDir(scratch)
    except Exception:
        pass
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale("sf0.001")


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
