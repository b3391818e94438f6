import os
from pathlib import Path

import pytest

from aislewise import Warehouse, build_session
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite generates many thousands of classes in one JVM, and none runs long enough to benefit from full JIT.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("aislewise tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root) -> Warehouse:
    return Warehouse.from_folder(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, data_root) -> Warehouse:
    return Warehouse.from_folder(spark, str(data_root / "sf0.01"))


@pytest.fixture
def build(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from a few rows per table. Omitted columns get default values."""

    def build_warehouse(**tables: list[dict]) -> Warehouse:
        return Warehouse.from_folder(
            spark, write_warehouse(tmp_path_factory.mktemp("warehouse"), **tables)
        )

    return build_warehouse


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
