import os
import tempfile

import pytest

from peerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8"}
    # A shared checkpoint folder is normally set by the cluster; tests take a fresh scratch one.
    extra.setdefault("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session = build_session("peerlens-tests", master="local[*]", extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
