import os
from pathlib import Path

import pytest

from civicprep.session import build_session
from tests.building import EdgeCaseDataGenerator, write_input_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseDataGenerator(seed=1).tables()
    )
