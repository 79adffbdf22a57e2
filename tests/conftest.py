from __future__ import annotations

import os
from pathlib import Path

import pytest

from shareshift import build_session
from tests.making import append_to_tables, generate_dirty_tables
from tests.running import LARGE_DATA_CONF, ConcurrentCaseRunner

pytest.register_assert_rewrite("tests.comparing")

MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", f"local[*, {MAX_TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    set_conf(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def side_by_side(spark):
    runner = ConcurrentCaseRunner(spark)
    yield runner
    runner.close()


@pytest.fixture(scope="session")
def sample_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(sample_folders) -> str:
    return str(sample_folders / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_folders) -> str:
    return str(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(sample_folders) -> str:
    """Return the path to the sample tables that contain nulls, duplicate rows and duplicate keys."""
    if not (sample_folders / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(sample_folders / "odd")


@pytest.fixture(scope="session")
def untidy_data(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=3)
    )


@pytest.fixture(params=["medium_data", "untidy_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
