"""Distributed exact split search for nodes with too many points for a single task.

As in SPRINT (Shafer et al., 1996), points are sorted once per feature, range-partitioned into
blocks and never shuffled again. Each node is a bounding box in feature space. The first scan
counts each box's points per block, giving the prefix sums that the second scan needs to evaluate
every threshold. Both scans prune blocks that overlap no box, and only the best split of each box
is collected to the driver.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from corvane.functions.information import GAIN_TOLERANCE
from corvane.operators.skew import broadcast_if_small
from corvane.operators.trees.points import (
    SplitCriteria,
    trace_decision_path,
    split_gains,
)
from corvane.workspace import Stored

# Maximum number of value ranges per feature in a scan predicate.
_MAX_RANGES = 32
_BLOCK_SCHEMA = (
    "block long, tree string, feature int, lowest double, highest double, points binary"
)
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1 << 20


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size so that full blocks reach Python one at a time.

    By default, a task receives many blocks per batch and holds them all in both Arrow and pandas.
    A batch size already set on the session takes precedence.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)


@dataclass(frozen=True)
class Box:
    """A node's bounding box: the points of one tree with ``low < x <= high`` in every feature."""

    tree: str
    path: str
    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def root(cls, tree: str, n_features: int) -> "Box":
        return cls(tree, "", (-math.inf,) * n_features, (math.inf,) * n_features)

    def child(self, feature: int, threshold: float, is_right: bool) -> "Box":
        bounds = list(self.low if is_right else self.high)
        bounds[feature] = threshold
        if is_right:
            return replace(self, path=self.path + "1", low=tuple(bounds))
        return replace(self, path=self.path + "0", high=tuple(bounds))


class SplitResult(NamedTuple):
    """A box's counts, the number of blocks it spans, and its best split, if any.

    Count arrays have an extra trailing entry: the number of distinct points. ``split`` is a row
    with ``feature``, ``threshold`` and the counts of the ``left`` child.
    """

    counts: np.ndarray
    n_blocks: int
    split: Row | None


class _BlockSlice(NamedTuple):
    """The points of a block that fall within one box, sorted by the block's feature.

    In the second scan, ``position`` holds the box's counts preceding this slice (``before``), its
    total counts (``whole``), its number of slices (``shares``), and the first feature value after
    this slice (``next_value``).
    """

    box_no: int
    block: int
    feature: int
    x: np.ndarray
    counts: np.ndarray
    position: dict | None


class SortedBlocks:
    """Weighted points (tree, features..., counts...), stored as one sorted copy per feature."""

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        criteria: SplitCriteria,
        points_per_task: int,
    ) -> None:
        self._rules = criteria
        self._task_points = points_per_task
        self._point_schema = points.schema
        feature_cols = points.columns[1 : 1 + criteria.n_features]
        count_cols = [*points.columns[1 + criteria.n_features :], "points"]

        def pack_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            batches = [batch.assign(points=1) for batch in batches]
            if not batches:
                return
            sorted_points = pd.concat(batches).sort_values("value")
            for key, group in sorted_points.groupby(["block", "tree", "feature"]):
                packed = _pack(
                    group[feature_cols].to_numpy().T, group[count_cols].to_numpy().T
                )
                yield pd.DataFrame([(*key, *group["value"].iloc[[0, -1]], packed)])

        n_partitions = max(
            math.ceil(n_points * criteria.n_features / points_per_task),
            points.sparkSession.sparkContext.defaultParallelism,
        )
        # Use the other features as tie-breakers so that even a hot value is split across blocks.
        blocks = Stored(
            points.select(
                "*", F.posexplode(F.array(*feature_cols)).alias("feature", "value")
            )
            .repartitionByRange(n_partitions, "tree", "feature", "value", *feature_cols)
            .withColumn(
                "block", F.spark_partition_id() * criteria.n_features + F.col("feature")
            )
            .mapInPandas(pack_blocks, _BLOCK_SCHEMA),
            "blocks",
        )
        self._blocks = blocks.frame
        self.n_blocks = blocks.rows
        self._n_counts = len(count_cols)

    def search(self, boxes: Sequence[Box]) -> dict[Box, SplitResult]:
        """Find the exact best split for each non-empty box. Boxes may overlap."""
        n_classes = self._rules.n_classes

        def find_candidate_splits(block_slice: _BlockSlice) -> list[tuple]:
            _, prefix_counts, totals, n_slices, next_value = (
                block_slice.position.values()
            )
            values = block_slice.x[block_slice.feature]
            cuts = np.flatnonzero(values != np.append(values[1:], next_value))
            left = (
                block_slice.counts.cumsum(axis=1).take(cuts, axis=1)
                + prefix_counts[:, None]
            )
            gains = split_gains(left[:n_classes], totals[:n_classes, None])
            # The globally best split must have a higher gain than all lower thresholds in its block.
            running_max = np.maximum.accumulate(np.append(-np.inf, gains))
            is_candidate = (gains > running_max[:-1]) & (
                gains >= running_max[-1] - GAIN_TOLERANCE
            )
            candidates = [
                (values[cuts[i]], gains[i], left[:, i])
                for i in np.flatnonzero(is_candidate)
            ]
            metadata = block_slice.box_no, totals, n_slices, block_slice.feature
            return [
                (*metadata, *candidate)
                for candidate in candidates or [(0.0, -np.inf, totals)]
            ]

        schema = (
            "box_no int, whole array<long>, shares long, "
            "feature int, threshold double, gain double, left array<long>"
        )
        candidates = _scan(self._located(boxes), boxes, find_candidate_splits, schema)
        min_gain = F.max("gain").over(Window.partitionBy("box_no")) - GAIN_TOLERANCE
        split = F.when(
            F.col("gain") > -math.inf, F.struct("feature", "threshold", "left")
        )
        tied = candidates.withColumn("bar", min_gain).where("gain >= bar")
        best_splits = tied.groupBy("box_no").agg(
            F.first("whole"), F.first("shares"), F.min(split)
        )
        rows = best_splits.collect()
        return {
            boxes[i]: SplitResult(np.array(totals), *rest) for i, totals, *rest in rows
        }

    def guess(self, boxes: Sequence[Box], levels: int) -> list[Box]:
        """Predict each box's descendants, assuming its splits only remove points from the tails."""
        criteria = self._rules
        tail_size = max(1, self._task_points // (2 * criteria.n_features))

        def extract_tails(block_slice: _BlockSlice) -> list[tuple]:
            prefix_counts = block_slice.position["before"]
            totals = block_slice.position["whole"]
            rank = prefix_counts[-1] + np.arange(block_slice.x.shape[1])
            in_tail = (rank < tail_size) | (rank >= totals[-1] - tail_size)
            if not in_tail.any():
                return []
            return [
                (
                    block_slice.box_no,
                    totals,
                    _pack(block_slice.x[:, in_tail], block_slice.counts[:, in_tail]),
                )
            ]

        def predict_path(tails: pd.DataFrame) -> pd.DataFrame:
            box_no, totals, _ = tails.iloc[0]
            x, counts = map(np.hstack, zip(*map(_unpack, tails["points"])))
            dedup_mask = ~pd.DataFrame(x.T).duplicated().to_numpy()
            x = x.compress(dedup_mask, axis=1)
            counts = counts.compress(dedup_mask, axis=1)
            # Collapse all non-tail points into one and use its decision path as the prediction.
            x = np.column_stack([np.median(x, axis=1), x])
            class_counts = np.column_stack([totals - counts.sum(axis=1), counts])[
                : criteria.n_classes
            ]
            max_steps = min(levels, criteria.max_depth - len(boxes[box_no].path) - 1)
            path = enumerate(trace_decision_path(x, class_counts, 0, max_steps))
            return pd.DataFrame([(box_no, step, *split) for step, split in path])

        schema = "box_no int, whole array<long>, points binary"
        tails = _scan(self._located(boxes), boxes, extract_tails, schema)
        paths = tails.groupBy("box_no").applyInPandas(
            predict_path,
            "box_no int, step int, feature int, threshold double, right boolean",
        )
        descendants = []
        for box_no, step, *split in sorted(paths.collect()):
            descendants.append(
                (descendants[-1] if step else boxes[box_no]).child(*split)
            )
        return descendants

    def points(self, boxes: Sequence[Box]) -> DataFrame:
        """Unpack the points in ``boxes`` into rows, with the box's ``path`` as the first column."""

        def to_rows(block_slice: _BlockSlice) -> pd.DataFrame:
            box = boxes[block_slice.box_no]
            return pd.DataFrame(
                dict(
                    enumerate(
                        [box.path, box.tree, *block_slice.x, *block_slice.counts[:-1]]
                    )
                )
            )

        first_feature_blocks = self._blocks.where(
            _overlap_filter(boxes, 0) if boxes else F.lit(False)
        )
        return _scan(
            first_feature_blocks,
            boxes,
            to_rows,
            f"path string, {self._point_schema.toDDL()}",
        )

    def _located(self, boxes: Sequence[Box]) -> DataFrame:
        """Return the blocks with points in ``boxes``, joined to their slices' ``positions``."""

        def summarise_slice(block_slice: _BlockSlice) -> list[tuple]:
            min_value = block_slice.x[block_slice.feature, 0]
            return [
                (
                    block_slice.box_no,
                    block_slice.feature,
                    block_slice.block,
                    min_value,
                    block_slice.counts.sum(axis=1),
                )
            ]

        predicates = [
            _overlap_filter(boxes, feature) for feature in range(self._rules.n_features)
        ]
        blocks = self._blocks.where(reduce(or_, predicates))
        schema = (
            "box_no int, feature int, block long, lowest double, counts array<long>"
        )
        # Each box has just one row per block here, i.e. one per task-sized chunk of its points.
        summaries = _scan(blocks, boxes, summarise_slice, schema).repartition("box_no")
        feature_window = Window.partitionBy("box_no", "feature")
        ordered_window = feature_window.orderBy("block")
        counts = [F.col("counts")[i] for i in range(self._n_counts)]
        slice_stats = summaries.select(
            "block",
            "box_no",
            F.array(
                *[F.sum(count).over(ordered_window) - count for count in counts]
            ).alias("before"),
            F.array(*[F.sum(count).over(feature_window) for count in counts]).alias(
                "whole"
            ),
            F.count("*").over(Window.partitionBy("box_no")).alias("shares"),
            F.lead("lowest", default=math.inf).over(ordered_window).alias("next_value"),
        )
        position = F.struct(*slice_stats.columns[1:])
        positions = slice_stats.groupBy("block").agg(
            F.collect_list(position).alias("positions")
        )
        return blocks.join(
            broadcast_if_small(positions, len(boxes) * self.n_blocks), "block"
        )


def _overlap_filter(boxes: Sequence[Box], feature: int) -> Column:
    """Build a predicate for a feature's blocks that may overlap ``boxes``.

    The predicate is kept simple enough for data skipping with Parquet statistics.
    """
    lows, highs = np.array(
        sorted((box.low[feature], box.high[feature]) for box in boxes)
    ).T
    highs = np.maximum.accumulate(highs)
    gaps = lows[1:] - highs[:-1]
    widest_gaps = np.sort(
        np.argsort(-gaps)[: min(_MAX_RANGES - 1, np.count_nonzero(gaps > 0))]
    )
    ranges = zip(
        lows[np.append(0, widest_gaps + 1)].tolist(),
        highs[np.append(widest_gaps, -1)].tolist(),
    )
    overlaps = [
        (F.col("highest") > low) & (F.col("lowest") <= high) for low, high in ranges
    ]
    return (F.col("feature") == feature) & reduce(or_, overlaps)


def _scan(
    blocks: DataFrame,
    boxes: Sequence[Box],
    map_slice: Callable[[_BlockSlice], list[tuple] | pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``map_slice`` to each non-empty block slice and return the rows, without a shuffle."""
    trees = np.array([box.tree for box in boxes], dtype=object)
    lows = np.array([box.low for box in boxes])
    highs = np.array([box.high for box in boxes])

    def iter_slices(block: dict) -> Iterator[_BlockSlice]:
        (x, counts), feature = _unpack(block["points"]), block["feature"]
        positions = {
            position["box_no"]: position for position in block.get("positions", ())
        }
        starts = x[feature].searchsorted(lows[:, feature], side="right")
        stops = x[feature].searchsorted(highs[:, feature], side="right")
        for i in np.flatnonzero((starts < stops) & (trees == block["tree"])):
            span = x[:, starts[i] : stops[i]]
            in_box = ((lows[i, :, None] < span) & (span <= highs[i, :, None])).all(
                axis=0
            )
            if in_box.any():
                point_indices = starts[i] + np.flatnonzero(in_box)
                slice_arrays = x.take(point_indices, axis=1), counts.take(
                    point_indices, axis=1
                )
                yield _BlockSlice(
                    i, block["block"], feature, *slice_arrays, positions.get(i)
                )

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                results = [
                    pd.DataFrame(rows)
                    for rows in map(map_slice, iter_slices(block))
                    if len(rows)
                ]
                if results:
                    yield pd.concat(results)

    return blocks.mapInPandas(scan_partition, schema)


def _pack(x: np.ndarray, counts: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(x))
    np.save(
        buffer, np.ascontiguousarray(counts, dtype=np.min_scalar_type(counts.max()))
    )
    return buffer.getvalue()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    buffer = io.BytesIO(packed)
    return np.load(buffer), np.load(buffer).astype("int64")
