import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from lexirank.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lexirank-tests-")
    session = build_session("local[8]", "lexirank-tests", 8,
                            {"spark.checkpoint.dir": scratch,
                             "spark.driver.memory": "8g"})
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    """A folder of the shared test tables, below TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, scale)
