import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from agripanel.session import build_session
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", app="agripanel-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": work})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
