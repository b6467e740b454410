import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airlens.operators.series import HOT_KEY_ROWS_SETTING
from airlens.sources.warehouse import Warehouse
from tests.support import settings, start_session, write_data_folder


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which queries are compared with their SQL, or 'empty'",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    name = request.config.getoption("--data-set")
    return (
        write_data_folder(spark, tmp_path_factory.mktemp(name), {})
        if name == "empty"
        else f"{data_root}/{name}"
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["plain", "sliced"])
def either_layout(request, spark) -> Iterator[bool]:
    """Run a test twice: with default settings, and with hot-key slicing forced for its largest key."""
    is_sliced = request.param == "sliced"
    slicing_conf = {
        HOT_KEY_ROWS_SETTING: 0,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, slicing_conf if is_sliced else {}):
        yield is_sliced
