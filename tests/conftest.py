"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from rxsieve.session import build_session
from tests.building import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests run many small queries that finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        # Without Hadoop's native library, the default manager spawns several processes per checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with 3,000 sample claims and their related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Data directory with 30,000 sample claims, enough to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory of small edge-case tables with nulls, duplicates, hot keys and invalid values."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table is empty except the saved models."""
    tables = {
        name: rows if name == "model_nodes" else []
        for name, rows in make_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
