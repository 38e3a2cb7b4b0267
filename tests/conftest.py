import os

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests import hostile_data
from tests.helpers import small_size_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedgate-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # This zone has a DST transition on 2025-03-09, within the test data's date range. Results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Spark starts the callback server with the first stream, but that races when several streams start concurrently.
    ensure_callback_server_started(session.sparkContext._gateway)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a realistic dataset of about 28,000 landed rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, ties, hot keys and malformed values."""
    return hostile_data.write(
        tmp_path_factory.mktemp("hostile"), hostile_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return hostile_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def root(tmp_path):
    """A per-test root path for a job's tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def everything_is_large(spark):
    with small_size_limits(spark):
        yield
