"""Deterministic sampling and train/test splits.

Every random draw is a hash of a seed and the row's content. Draws are independent of the input's
partitioning and row order, and stable across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings

_HASH_BITS = 64
_DIGIT_BITS = 12
_FRACTION_BITS = 53


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the given columns."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), _HASH_BITS - _FRACTION_BITS
    )
    return bits / float(1 << _FRACTION_BITS)


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a 0-based ``copy_no`` that distinguishes duplicate rows, so each gets its own draw.

    Duplicates are counted rather than shuffled to one task. Heavily duplicated rows are then
    expanded in chunks that are distributed across tasks.
    """
    columns = df.columns
    chunk_size = settings.task_rows(df.sparkSession)
    counts = df.groupBy(*columns).agg((F.count("*") - 1).alias("_last"))
    last_index = F.col("_last")
    chunk_start = F.col("_first")
    unskewed = counts.filter(last_index < chunk_size).withColumn("_first", F.lit(0))
    skewed = counts.filter(last_index >= chunk_size).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    chunks = unskewed.unionByName(skewed.repartition(*columns, "_first"))
    copy_no = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + (chunk_size - 1), last_index))
    )
    return chunks.select(*columns, copy_no.alias("copy_no"))


def add_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, uniform in [0, 1) and independent across rows, including duplicates."""
    indexed = add_duplicate_index(df)
    return indexed.select(*df.columns, uniform(seed, *indexed.columns).alias("draw"))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement."""
    _validate_fraction(fraction)
    return add_random_draw(df, seed).filter(F.col("draw") < fraction).drop("draw")


def random_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 1, folds: int | None = None
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_fraction``, else 'train'.

    If ``folds`` is set, also add a 0-based ``fold`` that randomly assigns each training row to
    one of that many folds. It is null for test rows.
    """
    _validate_fraction(test_fraction)
    train_fraction = 1 - test_fraction
    is_train = F.col("draw") < train_fraction
    new_columns = {"split": F.when(is_train, "train").otherwise("test")}
    if folds:
        new_columns["fold"] = F.when(
            is_train, (F.col("draw") / train_fraction * folds).cast("int")
        )
    return add_random_draw(df, seed).withColumns(new_columns).drop("draw")


def holdout_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_fraction)`` random rows, else 'train'.

    ``keys`` must uniquely identify a row. The test rows are those with the lowest hashes. The
    cutoff is found from histograms of hash prefixes, which avoids a full sort or shuffle.
    """
    _validate_fraction(test_fraction)
    key_hash = F.xxhash64(F.lit(seed), *keys)
    shift = _HASH_BITS - _DIGIT_BITS
    histogram = _histogram(df, F.shiftright(key_hash, shift))
    remaining = math.ceil(
        sum(size for _, size in histogram) * Fraction(str(test_fraction))
    )
    if not remaining:
        return df.withColumn("split", F.lit("train"))
    while True:
        for prefix, size in histogram:
            if remaining <= size:
                break
            remaining -= size
        cutoff_bucket = df.filter(F.shiftright(key_hash, shift) == prefix)
        if size <= settings.task_rows(df.sparkSession) or shift < _DIGIT_BITS:
            break
        shift -= _DIGIT_BITS
        histogram = _histogram(cutoff_bucket, F.shiftright(key_hash, shift))
    sort_key = F.struct(key_hash.alias("_lot"), *keys)
    selected = (
        cutoff_bucket.select(sort_key.alias("place")).orderBy("place").limit(remaining)
    )
    cutoff = selected.agg(F.max("place")).scalar()
    return df.withColumn("split", F.when(sort_key <= cutoff, "test").otherwise("train"))


def _histogram(df: DataFrame, bucket: Column) -> list[tuple[int, int]]:
    return sorted(df.groupBy(bucket).count().collect())


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
