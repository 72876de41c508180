import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from valora.session import local_session

    s = local_session(app="valora-tests", cores=4, shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"), driver_memory="8g")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
