import os

import pytest

from fleetlake.session import local_session


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="fleetlake-tests")
    yield s


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")
