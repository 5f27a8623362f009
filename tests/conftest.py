import os
import tempfile

import pytest

from caseflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    session = build_session("local[4]", "caseflow-tests", shuffle_partitions=8, extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="caseflow-scratch-")


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
