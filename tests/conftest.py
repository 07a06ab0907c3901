"""The Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest

from chartwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chartwatch-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chartwatch-test-ckpt-"))
    yield session
