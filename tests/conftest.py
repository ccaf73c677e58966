"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from shelfrank.sources.scratch import create_scratch_folder, scratch_scope
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_CLUSTER_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch_tables(spark):
    """Redirect scratch tables to an isolated directory and yield a function that counts them."""
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(create_scratch_folder(spark)).path).parent
        yield lambda: len(list(scratch_dir.rglob("_SUCCESS")))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def any_dir(request):
    """Run a test on the supplied tables, and again on the hostile ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test with both the broadcast plans for small tables and the shuffle plans for large, skewed ones."""
    with settings(spark, LARGE_CLUSTER_CONF if request.param == "shuffled" else {}):
        yield
