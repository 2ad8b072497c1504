"""Fixtures for the Spark session, dataset directories and limits that force large-data paths."""

import os

import pytest

from tests import odd_tables
from tests.support import TINY_LIMITS, session_settings
from trefoil import build_session

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # Use a zone with DST to catch timezone-naive timestamps that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Codegen compilation overhead outweighs the speedup on small inputs.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # Disable the JVM's optimizing JIT compiler for the same reason.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))
    }
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), {"trial_colorings": [(5, 7, 11)]}
    )


@pytest.fixture
def tiny_limits(spark):
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    """Parametrize over the dataset directories, forcing salting for the edge-case dataset."""
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param)
