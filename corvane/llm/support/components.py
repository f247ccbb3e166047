"""Connected components for clustering duplicates.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., 2014) until each
component is a star rooted at its smallest node. The number of steps is logarithmic in practice,
even for chains, and the edge count never grows. Between steps, each task also contracts the edges
in its own partition, acting as a combiner.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.skew import skew_aware_join
from corvane.workspace import Stored

EDGE_SCHEMA = "node long, root long"


def build_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_leaf = roots != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def with_components(members: Stored, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum node and id in each member's component.

    Multiple members may share a ``node``. ``edges`` holds (node, root) pairs in either direction.
    """
    stars = _contract_to_stars(edges)
    joined = skew_aware_join(members, stars.frame, ["node"], "left")
    members_with_root = Stored(
        joined.withColumn("root", F.coalesce("root", "node")), "members"
    )
    stars.release()
    component_ids = members_with_root.frame.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    # Materializing the ids decouples the join from their partitioning, so Spark can split it.
    return skew_aware_join(
        members_with_root, Stored(component_ids, "components").frame, ["root"]
    )


def _contract_to_stars(edges: DataFrame) -> Stored:
    current = Stored(edges.select("node", "root"), "links")
    while True:
        current = _replace_stored_edges(current, _contract_within_partitions(current))
        if _is_star_forest(current.frame):
            return current
        current = _replace_stored_edges(current, _large_star(current))
        current = _replace_stored_edges(current, _small_star(current))


def _replace_stored_edges(old: Stored, edges: DataFrame) -> Stored:
    new = Stored(edges, "links")
    old.release()
    return new


def _contract_within_partitions(edges: Stored) -> DataFrame:
    rows_per_task = settings.task_rows(edges.frame.sparkSession)

    def contract_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.record_batch(
            build_star_edges(*map(np.asarray, pa.concat_batches(pending).columns))
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= rows_per_task:
                yield contract_batches(pending)
                pending = []
        if pending:
            yield contract_batches(pending)

    return edges.frame.coalesce(math.ceil(edges.rows / rows_per_task) or 1).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, n_roots, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("n_roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _large_star(edges: Stored) -> DataFrame:
    """Repoint each edge from its root to that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: Stored) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that root."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_aware_join(edges, _min_root_per_node(edges), ["node"])
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _min_root_per_node(edges: Stored) -> DataFrame:
    return edges.frame.groupBy("node").agg(F.min("root").alias("lowest"))
