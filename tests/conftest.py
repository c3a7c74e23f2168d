import os

import pytest

from methyloom.session import local_session


def data_root(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session("methyloom-tests", cores="*", partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
