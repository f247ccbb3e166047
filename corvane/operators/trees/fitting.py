"""Fit a decision tree, or one per group, and return the nodes as a DataFrame.

Rows with identical feature values are first aggregated into weighted points. Large nodes are then
split by a distributed search, and each subtree small enough for one task is grown locally, as in
PLANET (Panda et al., 2009). Both strategies choose exactly the same splits.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.ordering import add_running_totals
from corvane.operators.trees.large_nodes import NODE_SCHEMA, LargeNodeSplitter
from corvane.operators.trees.points import NO_SPLIT, SplitCriteria, grow_subtrees
from corvane.operators.trees.sorted_blocks import small_transfers
from corvane.workspace import Stored

MAX_DEPTH = 80
# Up to this many points, growing a tree in a single task is faster than distributing the work.
MIN_DISTRIBUTED_POINTS = 20_000


def grow_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    group: str | None = None,
    held_out: Column | None = None,
    n_classes: int = 2,
    max_depth: int = MAX_DEPTH,
    min_samples_split: int = 2,
) -> DataFrame:
    """Grow decision trees and return one row per node.

    The columns are (tree, path, depth, feature, threshold, counts, held_counts, majority).

    Labels must be zero-based class indices and features must be finite. Each non-null value of
    ``group`` gets its own tree. Rows where ``held_out`` is true do not affect the splits, but are
    counted per class in the nodes they reach, so a tree can be evaluated without a scoring pass.
    """
    criteria = SplitCriteria(len(features), n_classes, max_depth, min_samples_split)
    points = _weighted_points(examples, features, label, group, held_out, n_classes)
    nodes = _grow(points, criteria)
    is_internal = F.col("feature") != NO_SPLIT
    train_counts = F.slice("counts", 1, n_classes)
    return nodes.select(
        "tree",
        "path",
        F.length("path").alias("depth"),
        F.when(is_internal, F.lit(list(features))[F.col("feature")]).alias("feature"),
        F.when(is_internal, F.col("threshold")).alias("threshold"),
        train_counts.alias("counts"),
        F.slice("counts", n_classes + 1, n_classes).alias("held_counts"),
        (F.array_position(train_counts, F.array_max(train_counts)) - 1)
        .cast("int")
        .alias("majority"),
    )


def fit_tree(
    examples: DataFrame, features: Sequence[str], label: str, **params: int
) -> DataFrame:
    """Fit a single decision tree, forwarding ``params`` to `grow_trees`.

    Returns (node_id, depth, feature, threshold, left_id, right_id, counts, prediction). Nodes are
    numbered from 0 in breadth-first order, left to right.
    """
    is_internal = F.col("feature").isNotNull()
    counters = {"nodes": F.lit(1), "splits": is_internal.cast("int")}
    nodes = Stored(
        grow_trees(examples, features, label, **params).withColumns(counters), "nodes"
    )
    numbered = add_running_totals(
        nodes.frame, ["tree"], ["depth", "path"], list(counters), nodes.rows
    )
    left_id = F.when(is_internal, 2 * F.col("splits_before") + 1)
    return numbered.select(
        F.col("nodes_before").alias("node_id"),
        "depth",
        "feature",
        "threshold",
        left_id.alias("left_id"),
        (left_id + 1).alias("right_id"),
        "counts",
        F.when(~is_internal, F.col("majority")).alias("prediction"),
    )


def sum_class_counts(counts_col: str) -> Column:
    """Sum an array column of class counts."""
    return F.aggregate(
        counts_col, F.lit(0).cast("long"), lambda total, count: total + count
    )


def evaluate_trees(
    nodes: DataFrame, depth_limits: Sequence[int] = (MAX_DEPTH,)
) -> DataFrame:
    """Compute the size and accuracy of the trees from `grow_trees`, truncated at each depth limit.

    Growth is greedy, so truncating a deep tree gives the shallower tree without refitting.
    """
    nodes_by_limit = nodes.withColumn("max_depth", F.explode(F.lit(list(depth_limits))))
    is_leaf = F.col("feature").isNull() | (F.col("depth") == F.col("max_depth"))
    metrics = []
    for subset, counts_col in (("train", "counts"), ("test", "held_counts")):
        n = F.sum(F.when(is_leaf, sum_class_counts(counts_col)))
        n_correct = F.sum(F.when(is_leaf, F.get(counts_col, F.col("majority"))))
        metrics += [
            n.alias(f"n_{subset}"),
            F.try_divide(n_correct, n).alias(f"{subset}_accuracy"),
        ]
    return (
        nodes_by_limit.where(F.col("depth") <= F.col("max_depth"))
        .groupBy("tree", "max_depth")
        .agg(F.count("*").alias("n_nodes"), F.max("depth").alias("depth"), *metrics)
    )


def _weighted_points(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    group: str | None,
    held_out: Column | None,
    n_classes: int,
) -> Stored:
    """Aggregate examples into weighted points (tree, features..., counts...).

    The counts are training rows per class, followed by any held-out rows per class.
    """
    tree = F.col(group).cast("string") if group else F.lit("")
    values = [F.col(name).cast("double") for name in features]
    feature_cols = [
        _validate_or_raise(
            value, F.abs(value) < math.inf, f"{name} must be finite"
        ).alias(f"x{i}")
        for i, (name, value) in enumerate(zip(features, values))
    ]
    is_valid = F.col(label).isin(list(range(n_classes)))
    class_idx = _validate_or_raise(
        F.col(label), is_valid, f"{label} must lie between 0 and {n_classes - 1}"
    )
    slot = (
        class_idx
        if held_out is None
        else class_idx + F.when(held_out, n_classes).otherwise(0)
    )
    slots = range(n_classes if held_out is None else 2 * n_classes)
    valid_examples = examples.where(tree.isNotNull())
    rows = valid_examples.select(tree.alias("tree"), *feature_cols, slot.alias("slot"))
    counts = [F.count_if(F.col("slot") == i).alias(f"count{i}") for i in slots]
    return Stored(rows.groupBy(*rows.columns[:-1]).agg(*counts), "points")


def _validate_or_raise(value: Column, is_valid: Column, error_message: str) -> Column:
    return F.when(is_valid, value).otherwise(F.raise_error(error_message))


def _grow(points: Stored, criteria: SplitCriteria) -> DataFrame:
    spark = points.frame.sparkSession
    task_points = min(
        settings.task_rows(spark), max(MIN_DISTRIBUTED_POINTS, points.rows // 2)
    )
    n_partitions = max(
        math.ceil(points.rows / task_points), spark.sparkContext.defaultParallelism
    )
    root_points = points.frame.select(F.lit("").alias("path"), "*")
    sizes = points.frame.groupBy("tree").count().where(F.col("count") > task_points)
    large_trees = dict(sizes.collect()) if points.rows > task_points else {}
    if not large_trees:
        return _grow_subtrees(root_points, criteria, n_partitions)
    is_large = F.col("tree").isin(list(large_trees))
    splitter = LargeNodeSplitter(
        points.frame.where(is_large), large_trees, criteria, task_points
    )
    with small_transfers(spark):
        upper_nodes, subtree_points = zip(*splitter.grow())
    remaining = reduce(
        DataFrame.unionByName, subtree_points, root_points.where(~is_large)
    )
    return reduce(
        DataFrame.unionByName,
        upper_nodes,
        _grow_subtrees(remaining, criteria, n_partitions),
    )


def _grow_subtrees(
    points: DataFrame, criteria: SplitCriteria, n_partitions: int
) -> DataFrame:
    """Partition points (path, tree, features..., counts...) by subtree and grow each locally."""
    batch_size = min(settings.task_rows(points.sparkSession), MIN_DISTRIBUTED_POINTS)

    def grow_batch(batch: pd.DataFrame) -> pd.DataFrame:
        node_idx, roots = pd.MultiIndex.from_frame(batch[["tree", "path"]]).factorize()
        trees, paths = (roots.get_level_values(level).to_numpy() for level in (0, 1))
        x = np.ascontiguousarray(
            batch.iloc[:, 2 : 2 + criteria.n_features].to_numpy().T
        )
        counts = np.ascontiguousarray(
            batch.iloc[:, 2 + criteria.n_features :].to_numpy().T
        )
        levels = grow_subtrees(x, counts, node_idx, paths, criteria)
        root_idx, path, feature, threshold, totals = map(np.hstack, zip(*levels))
        columns = [trees[root_idx], path, feature, threshold, list(totals.T)]
        return pd.DataFrame(dict(enumerate(columns)))

    def grow_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(grow_batch, _batch_by_subtree(batches, batch_size))

    partitioned = points.repartition(n_partitions, "tree", "path").sortWithinPartitions(
        "tree", "path"
    )
    return partitioned.mapInPandas(grow_partition, NODE_SCHEMA)


def _batch_by_subtree(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Rebatch sorted points, splitting at the first subtree boundary at or past ``batch_size``."""
    buffer = []
    n_buffered = 0
    prev_root = [None, None]
    for batch in batches:
        roots = batch[["tree", "path"]].to_numpy()
        start = 0
        for boundary in np.flatnonzero(
            (roots != np.vstack([prev_root, roots[:-1]])).any(axis=1)
        ):
            if n_buffered + boundary - start >= batch_size:
                yield pd.concat([*buffer, batch.iloc[start:boundary]])
                buffer, n_buffered, start = [], 0, boundary
        buffer.append(batch.iloc[start:])
        n_buffered = n_buffered + len(batch) - start
        prev_root = roots[-1]
    if buffer:
        yield pd.concat(buffer)
