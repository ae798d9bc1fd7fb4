import os
import tempfile

import pytest

from tarmac.session import build_session


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="tarmac-test-")
    session = build_session(
        app="tarmac-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false", "tarmac.store.dir": store,
               "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark):
    from tarmac.sources.store import TableStore
    return TableStore(spark, tempfile.mkdtemp(prefix="tarmac-store-"))
