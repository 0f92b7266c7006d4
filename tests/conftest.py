import os
from pathlib import Path

import pytest

from kerbline.session import build_session
from tests.awkward import write_edge_case_tables


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a daylight saving time zone, to expose time-zone-dependent results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    with build_session("local[*,2]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def model_dir(tmp_path_factory) -> str:
    """Edge-case tables with enough trips to train models on."""
    return write_edge_case_tables(tmp_path_factory.mktemp("model"), n_trips=7000)


@pytest.fixture(params=["data_dir", "model_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)
