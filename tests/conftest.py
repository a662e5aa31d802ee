import os
import tempfile

import pytest

from tidemark.session import local_session


@pytest.fixture(scope="session")
def spark():
    """One local session for all tests, with a fresh shared folder when none is configured."""
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = local_session(cores="4", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

