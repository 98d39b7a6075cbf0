import os
import tempfile

import pytest

from postsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8"}
    probe = build_session("postsift-tests", master="local[8]", extra=extra)
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="postsift-ckpt-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
