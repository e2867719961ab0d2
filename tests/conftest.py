import os
from pathlib import Path

import pytest

from footfall.session import build_session
from footfall.sources.folders import Folder
from tests import shops

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=3,
        settings={
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[6,2]",
            "spark.default.parallelism": "3",
            # This zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Keep small inputs in several partitions to expose bugs at partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcast(settings):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_tables():
    """Return the ``TEST_DATA_DIR`` path. Tests that need realistic tables are skipped if it is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(sample_tables):
    return str(sample_tables / "sf0.1")


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory):
    return shops.write_edge_case_dataset(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def tea_shop(tmp_path_factory):
    return shops.write_sample_dataset(tmp_path_factory.mktemp("tea"))


@pytest.fixture(params=["unruly_shop", "medium_shop"])
def data_dir(request):
    """Run a test on both the edge-case dataset and a realistic dataset."""
    return request.getfixturevalue(request.param)
