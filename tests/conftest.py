import os
import tempfile

import pytest

from ketframe.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", "ketframe-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": ck,
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
