import os
from pathlib import Path

import pytest

from ridespan.session import CHECKPOINT_SETTING, build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries, in a time zone whose DST must not affect results."""
    session = build_session(
        "local[*, 2]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, target_dir)
    return str(target_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize over the standard tables and a copy with nulls, extreme values and hot keys."""
    return request.getfixturevalue(request.param)
