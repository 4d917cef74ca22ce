import os
import tempfile

import pytest

from fleetops.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fleetops-tests", shuffle_partitions=4)
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetops-test-"))
    sc.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
