import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from churnlens.session import build_session  # noqa: E402


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required; there is no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="churnlens-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-tests-"))
    yield session


@pytest.fixture()
def store():
    """A fresh folder for tables written by one test."""
    return tempfile.mkdtemp(prefix="churnlens-store-")
