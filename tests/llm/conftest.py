from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import SMALL_BATCH_CONF
from tests.support import configured


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    with configured(spark, SMALL_BATCH_CONF):
        yield
