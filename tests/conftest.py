import os
import tempfile

import pytest

from rxmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rxmart-test-")
    session = build_session("local[8]", 8, "rxmart-tests", {
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(ckpt, "warehouse"),
    })
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
