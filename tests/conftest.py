import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="macropanel-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from macropanel.session import build_session

    session = build_session(
        app_name="macropanel-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={
            "macropanel.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"
