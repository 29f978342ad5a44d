import os
from pathlib import Path

import pytest

from civicspark.session import build_session
from civicspark.warehouse import Warehouse
from tests import datasets

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_root):
    """Path to the input dataset with the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_folder(data_root, tmp_path_factory):
    """Path to a dirty dataset with injected nulls, duplicate rows and duplicate keys."""
    return datasets.create_dirty_dataset(
        data_root / "sf0.01", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
