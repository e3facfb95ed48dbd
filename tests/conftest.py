import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from claimwise.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="claimwise-tests", master="local[4]", shuffle_partitions=4)
    # Tests run locally, where no shared folder is configured.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimwise-tests-"))
    yield session
    session.stop()
