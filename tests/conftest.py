import os

import pytest

from playmetrics.session import get_session


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    s = get_session("playmetrics-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "8g",
    })
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
