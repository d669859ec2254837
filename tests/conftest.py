"""Shared fixtures: one local session per test run and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clickdata import BASE, CLICK_STREAM, at
from eddy.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "eddy-tests", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eddy-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture()
def click_stream(spark):
    """The hand-worked stream as raw page views (text times, arrival one second later)."""
    rows = [(seq, user, url, at(t), BASE + dt.timedelta(seconds=t + 1)) for seq, user, url, t in CLICK_STREAM]
    return spark.createDataFrame(rows, "seq bigint, user_name string, url string, access_time string, "
                                       "arrival_ts timestamp")
