import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from mailyard.session import build_session

    session = build_session(
        app_name="mailyard-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="mailyard-test-ckpt-"),
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="mailyard-test-wh-"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return scale_dir("odd")
