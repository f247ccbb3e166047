"""Readers that load text files as DataFrames with one row per line.

Every reader accepts either text files or, if the location ends in ``.parquet``, a previously
ingested table that already has line numbers.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators.ordering import add_running_totals
from corvane.operators.skew import broadcast_if_small
from corvane.sources.tables import SCHEMAS
from corvane.workspace import Stored, hadoop_path

_MIN_SPLITS = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per ``line``, including blank lines. Row order is not guaranteed."""
    if _is_parquet(location):
        return spark.read.schema("line string").parquet(location)
    return spark.read.text(location).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, location: str, number: str) -> DataFrame:
    """Read lines numbered by file name, then position. ``number`` names the line number column."""
    with scanning_numbered_lines(spark, location, number) as (lines, _):
        return lines if _is_parquet(location) else Stored(lines, "lines").frame


@contextmanager
def scanning_numbered_lines(
    spark: SparkSession, location: str, number: str
) -> Iterator[tuple[DataFrame, int | None]]:
    """Like `read_numbered_lines`, but not materialized, so only valid inside the ``with`` block.

    Also yields the line count, or None for Parquet input.
    """
    if _is_parquet(location):
        yield spark.read.schema(f"{number} long, line string").parquet(location), None
        return
    with _pin_file_splits(spark), _numbered_scan(_scan(spark, location), groups=[]) as (
        lines,
        n_lines,
    ):
        yield lines.select(F.col("line_no").alias(number), "line"), n_lines


def read_books(spark: SparkSession, location: str) -> DataFrame:
    """Read a corpus of books as (book_id, line_no, line).

    Each top-level directory entry is one book: a text file, or a directory of text files
    concatenated in name order. Its ``book_id`` is a hash of its path. If ``location`` is a single
    file or a glob pattern, each matching file is a book.
    """
    scan = scan_books(spark, location)
    if _is_parquet(location):
        return scan
    with _pin_file_splits(spark), _numbered_scan(scan, groups=["book_id"]) as (
        lines,
        _,
    ):
        return Stored(lines.select("book_id", "line_no", "line"), "lines").frame


def scan_books(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_books`, but without numbering or materializing text input.

    Instead of ``line_no``, each line has its input ``split`` and a monotonically increasing
    ``place`` within it. Splits sort in file order, and each is read sequentially by a single task.
    """
    if _is_parquet(location):
        return spark.read.schema(SCHEMAS["book_lines"]).parquet(location)
    file_system, path = hadoop_path(spark, location)
    depth = file_system.makeQualified(path).depth()
    # Skip the URI scheme and host, then capture the path up to one level below the corpus root.
    book_path = F.regexp_extract(
        "split.file", rf"^[^/]*(?://[^/]*)?((?:/[^/]+){{1,{depth + 1}}})", 1
    )
    return _scan(spark, location).withColumn("book_id", F.xxhash64(book_path))


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _scan(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.text(location, recursiveFileLookup=True).selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS split",
        "xxhash64(_metadata.file_block_length, spark_partition_id()) AS layout",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits stable across scans. By default they depend on the live executor count."""
    if spark.conf.get(_MIN_SPLITS, None):
        yield
        return
    spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_SPLITS)


@contextmanager
def _numbered_scan(
    scan: DataFrame, groups: list[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the scan with a 1-based ``line_no`` per group, and the total line count.

    A first pass counts the lines per split, so only those counts are materialized and sorted.
    """
    split_id = F.xxhash64("split", "layout").alias("split_id")
    counts = scan.groupBy(*groups, "split", "layout").agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    split_sizes = Stored(counts, "splits", lines=F.zeroifnull(F.sum("lines")))
    offsets = add_running_totals(
        split_sizes.frame, groups, ["split"], ["lines"], at_most=split_sizes.rows
    ).select(
        split_id, (F.col("lines_before") + 1 - F.col("first_place")).alias("shift")
    )
    with_offsets = scan.select("*", split_id).join(
        broadcast_if_small(offsets, split_sizes.rows), "split_id", "left"
    )
    offset = F.coalesce(
        "shift", F.raise_error(F.lit("Two scans cut the text files differently"))
    )
    yield with_offsets.withColumn("line_no", F.col("place") + offset), split_sizes[
        "lines"
    ]
    split_sizes.release()
