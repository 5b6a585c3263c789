import os
import tempfile

import pytest

from harbor.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="harbor-test-")
    s = build_session(
        "harbor-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints",
               "harbor.workspace.dir": scratch + "/workspace",
               "spark.sql.warehouse.dir": scratch + "/warehouse",
               "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
