import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from decanter.session import build_session
    s = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="decanter-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(tables):
    return f"{tables}/sf0.01"


@pytest.fixture(scope="session")
def odd(tables):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{tables}/odd"
