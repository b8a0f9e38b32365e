import os

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "eventide-tests", shuffle_partitions=8,
                      conf={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
