import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from corvane.session import build_session
from tests.odd_tables import EDGE_CASE_ROWS, write_tables
from tests.support import LOW_LIMIT_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repository so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LOW_LIMIT_CONF):
        yield
