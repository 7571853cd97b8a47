from __future__ import annotations

import pytest

from lakesync.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("lakesync-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
