"""Distributed splitting of large trees until every pending node fits in a single task.

In deep trees, most splits separate only a few points at the extremes of a large node, which would
cost two scans per level. To avoid this, the next levels are predicted from those extreme points,
and the same two scans also search the speculative nodes' bounding boxes. Mispredictions are
discarded, so they only affect runtime.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from corvane import settings
from corvane.operators.trees.points import NO_SPLIT, SplitCriteria
from corvane.operators.trees.sorted_blocks import Box, SplitResult, SortedBlocks
from corvane.sources.tables import local_table
from corvane.workspace import Stored

NODE_SCHEMA = (
    "tree string, path string, feature int, threshold double, counts array<long>"
)

# Skip speculation for nodes larger than this multiple of the per-task point limit: their splits
# separate too many points to be predicted from the extremes.
MAX_SPECULATIVE_LOADS = 64
# Approximate number of points a core can check in the time it takes to launch two more scans.
_CHEAP_CHECKS_PER_CORE = 2_000_000


class _PendingNode(NamedTuple):
    box: Box
    n_points: int
    most_blocks: int


class LargeNodeSplitter:
    """Split nodes with more than ``task_points`` points and track their children.

    The number of such nodes per level is at most the input size divided by ``task_points``, and
    only their best splits are collected to the driver. Finished nodes are flushed to tables
    whenever their count reaches the broadcast row limit.
    """

    def __init__(
        self,
        points: DataFrame,
        sizes: dict[str, int],
        criteria: SplitCriteria,
        task_points: int,
    ) -> None:
        self._rules = criteria
        self._task_points = task_points
        self._spark = spark = points.sparkSession
        self._budget = settings.broadcast_rows(spark)
        self._cheap_checks = (
            _CHEAP_CHECKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self._blocks = SortedBlocks(points, sum(sizes.values()), criteria, task_points)
        self._waiting = deque(
            _PendingNode(
                Box.root(tree, criteria.n_features), size, self._blocks.n_blocks
            )
            for tree, size in sizes.items()
        )
        self._finished: list[tuple] = []
        self._small: list[Box] = []

    def grow(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield DataFrame pairs of (finished nodes, points of nodes that now fit in one task)."""
        levels_grown = 0
        while self._waiting:
            if len(self._finished) >= self._budget:
                nodes, points = self._hand_over()
                yield Stored(nodes, "nodes").frame, points
            batch, max_levels = self._next_batch()
            boxes = [node.box for node in batch]
            results = self._blocks.search(
                boxes + self._guess(batch, max_levels, levels_grown)
            )
            levels_grown = 0
            while boxes:
                boxes = [child for box in boxes for child in self._split(box, results)]
                levels_grown += 1
        yield self._hand_over()

    def _hand_over(self) -> tuple[DataFrame, DataFrame]:
        finished_nodes = self._finished
        small_boxes = self._small
        self._finished, self._small = [], []
        points = Stored(self._blocks.points(small_boxes), "points").frame
        return local_table(self._spark, finished_nodes, NODE_SCHEMA), points

    def _next_batch(self) -> tuple[list[_PendingNode], int]:
        """Dequeue a non-empty batch and return it with the speculation depth the budget allows."""
        batch = [self._waiting.popleft()]
        n_blocks = batch[0].most_blocks
        while self._waiting and n_blocks + self._waiting[0].most_blocks <= self._budget:
            batch.append(self._waiting.popleft())
            n_blocks += batch[-1].most_blocks
        return batch, self._budget // n_blocks - 1

    def _guess(
        self, batch: list[_PendingNode], max_levels: int, levels_grown: int
    ) -> list[Box]:
        """Predict the boxes to search speculatively, up to ``max_levels`` ahead.

        Looks ahead three times as many levels as the last scans grew, or more if checks are cheap.
        """
        eligible = [
            node
            for node in batch
            if node.n_points <= MAX_SPECULATIVE_LOADS * self._task_points
        ]
        if not eligible or max_levels < 1:
            return []
        cheap_levels = self._cheap_checks // sum(node.n_points for node in eligible)
        levels = min(max_levels, max(3 * levels_grown, cheap_levels, 1))
        return self._blocks.guess([node.box for node in eligible], levels)

    def _split(self, box: Box, results: dict[Box, SplitResult]) -> list[Box]:
        """Record a searched node, dispatch its children and return those searched speculatively."""
        counts, n_blocks, split = results[box]
        if not (split and self._rules.may_split(counts, len(box.path))):
            self._record(box, counts)
            return []
        self._record(box, counts, split.feature, split.threshold)
        searched_children = []
        for is_right, child_counts in (
            (False, np.array(split.left)),
            (True, counts - split.left),
        ):
            child = box.child(split.feature, split.threshold, is_right)
            n_points = child_counts[-1]
            if not self._rules.may_split(child_counts, len(child.path)):
                self._record(child, child_counts)
            elif child in results:
                searched_children.append(child)
            elif n_points <= self._task_points:
                self._small.append(child)
            else:
                self._waiting.append(_PendingNode(child, n_points, n_blocks))
        return searched_children

    def _record(
        self,
        box: Box,
        counts: np.ndarray,
        feature: int = NO_SPLIT,
        threshold: float = 0.0,
    ) -> None:
        self._finished.append(
            (box.tree, box.path, feature, threshold, counts[:-1].tolist())
        )
