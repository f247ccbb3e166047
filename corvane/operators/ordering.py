"""Ranks, row numbers and running totals that avoid sorting a large input in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvane import settings
from corvane.workspace import Stored

SortOrder = Sequence[Column | str]

SCORE_DECIMALS = 6
# monotonically_increasing_id() keeps the row's index within its partition in this many low bits.
_ROW_BITS = 33


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression on a score, rounded to ignore floating-point noise."""
    return F.round(score_col, SCORE_DECIMALS).desc()


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``rank``. Each task emits only its local top k."""
    return top_k_per_group(df.orderBy(*order).limit(k), [], order, k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    top_rows = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("long"))


def paginate(df: DataFrame, order: SortOrder, offset: int, limit: int) -> DataFrame:
    """Return ``limit`` rows after skipping ``offset``, with their 0-based position as ``pos``."""
    page = top_k(df, order, offset + limit).filter(F.col("rank") > offset)
    return page.select((F.col("rank") - 1).alias("pos"), *df.columns)


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. The sort order must have no ties.

    Each range partition is numbered independently; only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = Stored(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    ).frame
    partition_id = F.shiftright("_place", _ROW_BITS)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.lit(list(offsets)).cast("array<long>")[partition_id.cast("int")]
    return indexed.withColumn(
        output_col, offset + F.col("_place") % (1 << _ROW_BITS)
    ).drop("_place")


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Add ``<value>_before``, the sum over a group's preceding rows, and ``<value>_total``.

    The order must have no ties within a group, and group keys must not be null. ``at_most`` is
    a known upper bound on the group size. Unless it guarantees that every group fits in one task,
    the rows are range-partitioned and only the partition sums go through a per-group window.
    """
    if at_most is not None and at_most <= settings.task_rows(df.sparkSession):
        return df.withColumns(_window_sums(groups, order, value_cols))
    partitioned = df.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    stored_df = Stored(partitioned, "ranges").frame
    keys = [*groups, "_range"]
    partition_sums = stored_df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    global_sums = _window_sums(groups, ["_range"], value_cols)
    offsets = partition_sums.withColumns(global_sums).drop(*value_cols)
    local_sums = _window_sums(keys, order, value_cols)
    before_cols = [f"{c}_before" for c in value_cols]
    totals = stored_df.join(offsets, keys).withColumns(
        {c: F.col(c) + local_sums[c] for c in before_cols}
    )
    return totals.select(*df.columns, *global_sums)


def _window_sums(
    groups: Sequence[str], order: SortOrder, value_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*groups).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for column in value_cols:
        sums[f"{column}_before"] = F.sum(column).over(running_window) - F.col(column)
        sums[f"{column}_total"] = F.sum(column).over(full_window)
    return sums


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key, reducing map-side before the shuffle."""
    return top_k_per_group(df, keys, [F.desc(version_col)], 1).drop("rank")
