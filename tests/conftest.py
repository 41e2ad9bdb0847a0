import os
import tempfile

import pytest

from signalframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("signalframe-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    work = tempfile.mkdtemp(prefix="signalframe-tests-")
    # Tests own their session, so they name their own folders.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    session.conf.set("spark.signalframe.workDir", os.path.join(work, "work"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
