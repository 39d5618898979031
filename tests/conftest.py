"""Shared fixtures: one local Spark session and the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables (and the
``odd`` copy with nulls and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
INPUT_TABLES = (
    "road_sections",
    "crash_reports",
    "parish_ref",
    "highway_class_ref",
    "spf_coefficients",
    "count_corrections",
    "route_watchlist",
)


def table_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadrisk-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="roadrisk-test-")


@pytest.fixture(scope="session")
def small():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")
