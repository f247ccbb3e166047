"""Data skew mitigation: hot key detection, salted joins, join hints and repartitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.workspace import Stored

MAX_HOT_KEYS = 1_000
MAX_SHARDS = 2_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that exceed the per-task row limit, and the number of shards per key."""

    hashes: tuple[int, ...] = ()
    shards: int = 1


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int | None, weight: str | None = None
) -> HotKeys:
    """Find the most skewed keys, measuring load by row count or the sum of the ``weight`` column.

    ``at_most`` is a known upper bound on any key's load (None for empty input). If it is within
    the per-task row limit, no Spark job runs. Any hot key omitted because of ``MAX_HOT_KEYS``
    accounts for less than 0.1% of the total load.
    """
    rows_per_task = settings.task_rows(df.sparkSession)
    if (at_most or 0) <= rows_per_task:
        return HotKeys()
    top_keys = (
        df.groupBy(F.xxhash64(*keys).alias("hash"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("load"))
        .filter(F.col("load") > rows_per_task)
        .orderBy(F.desc("load"), "hash")
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not top_keys:
        return HotKeys()
    n_shards = min(math.ceil(top_keys[0].load / rows_per_task), MAX_SHARDS)
    return HotKeys(tuple(row.hash for row in top_keys), n_shards)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their ``facts`` rows across tasks.

    Only ``lookup`` rows with hot keys are replicated, once per shard. The salt is a hash of the
    fact row, so it is deterministic across task retries. Duplicate rows get the same salt, so
    ``facts`` should contain distinct rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join cannot be a {how!r} join")
    if not hot_keys.hashes:
        return facts.join(lookup, list(keys), how)
    n_shards = F.when(
        F.xxhash64(*keys).isin(list(hot_keys.hashes)), hot_keys.shards
    ).otherwise(1)
    salted_facts = facts.withColumn("_shard", F.pmod(F.hash(*facts.columns), n_shards))
    replicated_lookup = lookup.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_shard"], how).drop("_shard")


def skew_aware_join(
    facts: Stored, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in a materialised table and run a `salted_join` with them."""
    hot_keys = find_hot_keys(facts.frame, keys, at_most=facts.rows)
    return salted_join(facts.frame, lookup, keys, hot_keys, how)


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow lookup (a few numeric columns) if its row count is within the limit."""
    return (
        F.broadcast(lookup)
        if n_rows <= settings.broadcast_rows(lookup.sparkSession)
        else lookup
    )


def hint_shuffle_join(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffle hash join if the lookup's partitions fit in memory, else a sort-merge join.

    Without a hint, the planner may broadcast a well-compressed fact table when it cannot estimate
    the lookup's size, and then run the whole join in the lookup's few tasks.
    """
    spark = lookup.sparkSession
    partition_rows = n_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lookup.hint(
        "shuffle_hash" if partition_rows <= settings.broadcast_rows(spark) else "merge"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough files or partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)
