"""Decision tree inference from a stored node table."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.workspace import Stored


class TreeScorer:
    """Scores rows with a tree from `fit_tree`.

    The upper levels are broadcast up to the size limit, which usually covers the whole tree.
    Rows that reach deeper nodes continue their traversal with one join per level.
    """

    def __init__(self, nodes: DataFrame, features: Sequence[str]) -> None:
        self._features = list(features)
        feature_idx = F.array_position(F.lit(self._features), F.col("feature")) - 1
        self._nodes = nodes.select(
            "node_id",
            feature_idx.alias("feature"),
            "threshold",
            "left_id",
            "depth",
            "prediction",
        )
        limit = settings.broadcast_rows(nodes.sparkSession)
        top_nodes = (
            self._nodes.filter(F.col("node_id") < limit)
            .fillna(-1)
            .toArrow()
            .sort_by("node_id")
        )
        columns = {name: top_nodes[name].to_numpy() for name in top_nodes.column_names}
        self.is_empty = not top_nodes.num_rows
        self._is_whole = columns["left_id"].max(initial=-1) + 1 < top_nodes.num_rows
        self._top = nodes.sparkSession.sparkContext.broadcast(columns)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``leaf_depth``; null for non-finite features or an empty tree."""
        if self.is_empty:
            return df.selectExpr(
                "*", "int(NULL) AS prediction", "int(NULL) AS leaf_depth"
            )
        routed = df.withColumn("_at", self._descend())
        if not self._is_whole:
            routed = self._walk_on(Stored(routed, "walk"))
        leaf_depth = F.col("_at.depth").alias("leaf_depth")
        return routed.select(*df.columns, "_at.prediction", leaf_depth)

    def _descend(self) -> Column:
        """Traverse the broadcast nodes to each row's leaf or first non-broadcast ``node_id``."""
        broadcast_nodes = self._top

        @F.arrow_udf("node_id long, depth int, prediction int")
        def traverse(*feature_arrays: pa.Array) -> pa.Array:
            top_nodes = broadcast_nodes.value
            n_nodes = len(top_nodes["node_id"])
            x = np.array(
                [column.to_numpy(zero_copy_only=False) for column in feature_arrays]
            )
            is_finite = np.isfinite(x).all(axis=0)
            node_ids = np.zeros(x.shape[1], dtype="int64")
            active_rows = np.flatnonzero(is_finite)
            while len(
                active_rows := active_rows[
                    top_nodes["feature"][node_ids[active_rows]] >= 0
                ]
            ):
                current = node_ids[active_rows]
                goes_right = (
                    x[top_nodes["feature"][current], active_rows]
                    > top_nodes["threshold"][current]
                )
                node_ids[active_rows] = top_nodes["left_id"][current] + goes_right
                active_rows = active_rows[node_ids[active_rows] < n_nodes]
            is_unscored = ~is_finite | (node_ids >= n_nodes)
            fields = {"node_id": pa.array(node_ids, mask=node_ids < n_nodes)}
            for name in ("depth", "prediction"):
                fields[name] = pa.array(
                    top_nodes[name].take(node_ids, mode="clip"), mask=is_unscored
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return traverse(*[F.col(name).cast("double") for name in self._features])

    def _walk_on(self, routed: Stored) -> DataFrame:
        nodes = self._nodes.select(
            F.col("node_id").alias("_id"), F.struct("*").alias("_node")
        )
        node = F.col("_node")
        is_pending = F.col("_at.node_id").isNotNull()
        goes_right = (
            F.array(*self._features)[node["feature"].cast("int")] > node["threshold"]
        )
        child_id = (node["left_id"] + goes_right.cast("int")).alias("node_id")
        completed_dfs = [routed.frame.filter(~is_pending)]
        while routed.rows:
            pending = routed.frame.filter(is_pending).withColumn(
                "_id", F.col("_at.node_id")
            )
            hot_keys = find_hot_keys(pending, ["_id"], at_most=routed.rows)
            next_level = salted_join(pending, nodes, ["_id"], hot_keys).withColumn(
                "_at", F.struct(child_id, "_node.depth", "_node.prediction")
            )
            routed = Stored(next_level.drop("_id", "_node"), "walk")
            completed_dfs.append(routed.frame.filter(~is_pending))
        return reduce(DataFrame.unionByName, completed_dfs)
