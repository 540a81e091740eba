import os
import tempfile

import pytest

from docharvest.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(sf):
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app="docharvest-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="docharvest-tests-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
