"""In-memory tree training on a bounded set of weighted points within a single task.

``x`` has shape (features, points) and ``counts`` has shape (classes, points).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from corvane.functions.information import GAIN_TOLERANCE

NO_SPLIT = -1


@dataclass(frozen=True)
class SplitCriteria:
    """Conditions for splitting a node.

    Rows of ``counts`` beyond ``n_classes`` are aggregated but not used for training.
    """

    n_features: int
    n_classes: int
    max_depth: int
    min_samples_split: int

    def may_split(self, counts: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        class_counts = counts[: self.n_classes]
        is_impure = np.count_nonzero(class_counts, axis=0) > 1
        return (
            is_impure
            & (depth < self.max_depth)
            & (class_counts.sum(axis=0) >= self.min_samples_split)
        )


def split_gains(left: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Compute the information gain of each candidate split, or -inf if a child would be empty.

    Each column of ``left`` holds the left child's class counts for one candidate.
    """
    n_left, n = left.sum(axis=0), parent.sum(axis=0)
    reduction = (
        _entropy_mass(parent) - _entropy_mass(left) - _entropy_mass(parent - left)
    )
    return np.where((0 < n_left) & (n_left < n), reduction / np.maximum(n, 1), -np.inf)


def _entropy_mass(counts: np.ndarray) -> np.ndarray:
    return _n_log_n(counts.sum(axis=0)) - _n_log_n(counts).sum(axis=0)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log2(np.maximum(counts, 1))


def find_best_splits(
    x: np.ndarray,
    class_counts: np.ndarray,
    sort_orders: list[np.ndarray],
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best split feature and threshold for each node in a batch.

    ``sort_orders`` holds each feature's point indices, sorted by node and then by value.
    ``sizes`` holds the number of points in each node.
    """
    ends = sizes.cumsum()
    candidates = []
    for values, order in zip(x, sort_orders):
        sorted_values = values[order]
        is_run_end = np.append(sorted_values[1:] != sorted_values[:-1], True)
        is_run_end[ends - 1] = True
        cuts = np.flatnonzero(is_run_end)
        offsets = np.searchsorted(cuts, ends - sizes)
        n_cuts = np.diff(offsets, append=len(cuts))
        cumulative = class_counts.take(order, axis=1).cumsum(axis=1)
        totals = np.diff(cumulative[:, ends - 1], prepend=0)
        left = cumulative.take(cuts, axis=1) - (
            cumulative[:, ends - 1] - totals
        ).repeat(n_cuts, axis=1)
        gains = split_gains(left, totals.repeat(n_cuts, axis=1))
        candidates.append((gains, sorted_values[cuts], offsets, n_cuts))

    best_gain = np.max(
        [np.maximum.reduceat(gains, offsets) for gains, _, offsets, _ in candidates],
        axis=0,
    )
    min_gain = np.where(np.isfinite(best_gain), best_gain - GAIN_TOLERANCE, np.inf)
    feature = np.full(len(sizes), NO_SPLIT)
    threshold = np.zeros(len(sizes))
    for feature_idx, (gains, values, offsets, n_cuts) in enumerate(candidates):
        min_threshold = np.minimum.reduceat(
            np.where(gains >= min_gain.repeat(n_cuts), values, np.inf), offsets
        )
        is_best = np.isfinite(min_threshold) & (feature == NO_SPLIT)
        feature[is_best], threshold[is_best] = feature_idx, min_threshold[is_best]
    return feature, threshold


def grow_subtrees(
    x: np.ndarray,
    counts: np.ndarray,
    root_idx: np.ndarray,
    paths: np.ndarray,
    criteria: SplitCriteria,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Grow a batch of subtrees, yielding (root, path, feature, threshold, counts) per level.

    ``root_idx`` gives each point's subtree root as an index into ``paths``. A path encodes the
    branches taken from the root of the full tree: '0' for left and '1' for right.
    """
    sort_orders = [np.lexsort((values, root_idx)) for values in x]
    roots = np.arange(len(paths))
    sizes = np.bincount(root_idx)
    depths = np.array([len(path) for path in paths])
    while len(roots):
        point_indices = sort_orders[0]
        totals = np.add.reduceat(
            counts.take(point_indices, axis=1), sizes.cumsum() - sizes, axis=1
        )
        feature, threshold = find_best_splits(
            x, counts[: criteria.n_classes], sort_orders, sizes
        )
        feature[~criteria.may_split(totals, depths)] = NO_SPLIT
        yield roots, paths, feature, threshold, totals

        has_split = feature != NO_SPLIT
        goes_right = x[feature.repeat(sizes), point_indices] > threshold.repeat(sizes)
        left_child_idx = np.where(has_split, 2 * has_split.cumsum() - 2, -2)
        child_idx = np.empty_like(root_idx)
        child_idx[point_indices] = left_child_idx.repeat(sizes) + goes_right
        sort_orders = [order[child_idx[order] >= 0] for order in sort_orders]
        sort_orders = [
            order[child_idx[order].argsort(kind="stable")] for order in sort_orders
        ]
        sizes = np.bincount(child_idx[sort_orders[0]])
        roots = roots[has_split].repeat(2)
        depths = depths[has_split].repeat(2) + 1
        paths = np.add.outer(
            paths[has_split], np.array(["0", "1"], dtype=object)
        ).ravel()


def trace_decision_path(
    x: np.ndarray, class_counts: np.ndarray, point_idx: int, max_steps: int
) -> Iterator[tuple[int, float, bool]]:
    """Yield (feature, threshold, goes_right) along a point's decision path, from the root down."""
    sort_orders = [values.argsort() for values in x]
    for _ in range(max_steps):
        (feature,), (threshold,) = find_best_splits(
            x, class_counts, sort_orders, np.array([len(sort_orders[0])])
        )
        if feature == NO_SPLIT or any(
            point_idx in (order[0], order[-1]) for order in sort_orders
        ):
            return
        goes_right = x[feature] > threshold
        yield int(feature), float(threshold), bool(goes_right[point_idx])
        sort_orders = [
            order[goes_right[order] == goes_right[point_idx]] for order in sort_orders
        ]
