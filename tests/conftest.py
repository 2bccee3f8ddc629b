import os
import tempfile

import pytest

from reelhouse.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 export folders (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    s = build_session(
        "local[4]",
        "reelhouse-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelhouse-case-")


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_folder():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path
