import pytest

from tests.conftest import scale_dir


@pytest.fixture(scope="session")
def sf1():
    return scale_dir("sf0.1")
