"""Size limits read from the Spark config. They affect execution but do not change exact results."""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.corvane.taskRows"
BROADCAST_ROWS = "spark.corvane.broadcastRows"
BLOCK_LINES = "spark.corvane.blockLines"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should process for one key, subgraph or subtree."""
    return get_positive_int(spark, TASK_ROWS, 200_000)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a word list, model or lookup table."""
    return get_positive_int(spark, BROADCAST_ROWS, 1_000_000)


def get_block_lines(spark: SparkSession) -> int:
    """Return the maximum number of consecutive book lines concatenated into one text block."""
    return get_positive_int(spark, BLOCK_LINES, 256)


def get_positive_int(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer config value, raising ValueError if it is less than 1."""
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value
