"""Intermediate tables materialized in the cluster's shared directory.

A result that is reused, or that ends an iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, lets it survive executor loss, and gives the
planner accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Up to this many files, scanning a column or two in one task is faster than adding a second stage.
_FILES_PER_SIZE_TASK = 16

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="corvane-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths allocated by `new_temp_path` within this context.

    DataFrames read those paths lazily, so results must be consumed or saved before exiting.
    """
    temp_paths: list[str] = []
    token = _scoped_folders.set(temp_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in temp_paths:
            _delete_folder(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate across successive steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _delete_folder(spark: SparkSession, temp_path: str) -> None:
    file_system, path = hadoop_path(spark, temp_path)
    file_system.delete(path, True)


class Stored:
    """A DataFrame computed once and materialized in the shared directory.

    ``frame`` reads it back and ``rows`` is its row count. Keyword arguments define aggregate
    metrics, available as ``stored[name]``. All metrics are computed together on first access, in
    one scan of only the columns they reference.
    """

    def __init__(self, source_df: DataFrame, prefix: str, **metrics: Column) -> None:
        self._folder = new_temp_path(source_df.sparkSession, prefix)
        self._aggregates = [metric.alias(name) for name, metric in metrics.items()]
        self.frame = self._written(source_df)

    def _written(self, df: DataFrame) -> DataFrame:
        df.write.parquet(self._folder)
        return df.sparkSession.read.schema(df.schema).parquet(self._folder)

    @classmethod
    def result_of(
        cls, spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
    ) -> "Stored":
        """Materialize the result of ``compute`` and delete the intermediate tables it created."""
        outer_scope_paths = _scoped_folders.get([])
        with cleaned_up(spark):
            result = cls(compute(), prefix)
            _scoped_folders.get().remove(result._folder)
            outer_scope_paths.append(result._folder)
        return result

    @cached_property
    def _measures(self) -> Row:
        is_small = len(self.frame.inputFiles()) <= _FILES_PER_SIZE_TASK
        df = self.frame.coalesce(1) if is_small else self.frame
        return df.agg(F.count("*").alias("rows"), *self._aggregates).collect()[0]

    @property
    def rows(self) -> int:
        return self["rows"]

    def __getitem__(self, metric_name: str) -> Any:
        return self._measures[metric_name]

    def release(self) -> None:
        """Delete the files. Call only once nothing will read ``frame`` or compute its metrics."""
        _delete_folder(self.frame.sparkSession, self._folder)


class BucketedTable(Stored):
    """A materialized table bucketed by ``key``, so grouping or joining on it avoids a shuffle."""

    def __init__(
        self,
        source_df: DataFrame,
        prefix: str,
        key: str,
        n_buckets: int,
        **metrics: Column,
    ) -> None:
        self._key = key
        self._n_buckets = min(
            n_buckets, int(source_df.sparkSession.conf.get(_MAX_BUCKETS_SETTING))
        )
        super().__init__(source_df, prefix, **metrics)

    def _written(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        table_name = f"corvane_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._n_buckets, self._key)
        writer.saveAsTable(table_name, "parquet", path=self._folder)
        # Bucket metadata is only in the catalog. The DataFrame and files stay valid after the drop.
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
