from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from cropmart.session import build_session
from cropmart.storage.warehouse import Warehouse
from tests.hostile import make_adversarial_tables
from tests.support import data_dir, write_inputs

cloudpickle.register_pickle_by_value(tests)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="a folder under TEST_DATA_DIR, or 'hostile' to generate one",
    )


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("hostile"), make_adversarial_tables(seed=2)
    )


@pytest.fixture(scope="session")
def input_dir(request: pytest.FixtureRequest) -> str:
    """Return the input directory for full-table tests, as selected by ``--tables``."""
    dataset = request.config.getoption("--tables", "sf0.01")
    return (
        request.getfixturevalue("hostile_dir")
        if dataset == "hostile"
        else data_dir(dataset)
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)
