"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from roadpulse.operators.generic.grouping import MAX_ROWS_PER_KEY_SETTING
from roadpulse.schema import TABLE_SCHEMAS
from roadpulse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs don't benefit from the optimizing JIT compiler or checksums.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def in_pieces(spark):
    """Force every key to be split as if skewed, and disable AQE partition coalescing."""
    overrides = {
        MAX_ROWS_PER_KEY_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["whole keys", "keys in pieces"])
def either_grouping(request):
    """Run a test once with whole keys and once with keys in pieces."""
    if request.param == "keys in pieces":
        request.getfixturevalue("in_pieces")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, covering nine days of a small sensor network."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with an empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
