"""Strongly connected components, based on the Multistep method of Slota et al. (2014).

Each vertex starts with a random label. Label propagation finds the minimum label among the vertices
that can reach it (its ancestor) and among those it can reach (its descendant).

1. If both labels refer to the same vertex, it is in that vertex's component. This holds after any
   number of hops, so a few hops contract the dense core of a graph into its main hub.
2. Once the labels converge, all vertices in a component have the same (ancestor, descendant) pair,
   which splits the remaining graph into independent partitions. Large partitions are split again.
3. Partitions that fit in one task are solved locally by depth-first search, regardless of diameter.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.graph.model import Graph, NotConverged, join_both_endpoints
from corvane.operators.skew import (
    HotKeys,
    hint_shuffle_join,
    find_hot_keys,
    skew_aware_join,
    salted_join,
)
from corvane.workspace import Stored

CONTRACTION_HOPS = 2
HOPS_PER_STEP = 3
_MIN_LONG = -(2**63)


def strongly_connected_components(graph: Graph, max_steps: int = 1_000) -> DataFrame:
    """Return (id, component) for each vertex, identifying a component by its smallest vertex id.

    Raises `NotConverged` instead of returning partial results if either partitioning or label
    propagation needs more than ``max_steps`` iterations.
    """
    cores = Stored(_contract_cores(graph), "cores")
    contracted_edges = (
        join_both_endpoints(graph.edges, cores.frame, graph.hubs)
        .filter("src_core != dst_core")
        .selectExpr("src_core AS src", "dst_core AS dst", "0L AS part")
        .distinct()
    )
    leaders = _find_component_leaders(Stored(contracted_edges, "edges"), max_steps)
    cores_with_leaders = skew_aware_join(cores, leaders, ["core"], "left")
    members = Stored(
        cores_with_leaders.selectExpr("id", "coalesce(leader, core) AS leader"),
        "members",
    )
    component_ids = members.frame.groupBy("leader").agg(F.min("id").alias("component"))
    return skew_aware_join(members, component_ids, ["leader"]).select("id", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """Return (component, size) from the output of `strongly_connected_components`."""
    return components.groupBy("component").agg(F.count("*").alias("size"))


def component_edge_counts(graph: Graph, components: DataFrame) -> DataFrame:
    """Count internal, incoming and outgoing edges as (component, size, n_inner, n_in, n_out)."""
    components = Stored(components, "components").frame
    component_edges = join_both_endpoints(
        graph.edges, components, graph.hubs
    ).selectExpr("*", "if(src_component = dst_component, 0, weight) AS crossing")
    counts = component_edges.selectExpr(
        """stack(2, src_component, 0, weight - crossing, 0L, crossing,
                    dst_component, 0, 0L, crossing, 0L)
           AS (component, size, n_inner, n_in, n_out)"""
    ).union(components.selectExpr("component", "1", "0", "0", "0"))
    return counts.groupBy("component").agg(
        *[F.sum(c).alias(c) for c in counts.columns[1:]]
    )


def _contract_cores(graph: Graph) -> DataFrame:
    """Return (id, core): each vertex's own label, or that of a vertex in the same component."""
    hub_serial = graph.vertices.agg(
        F.max_by("serial", F.least("in_degree", "out_degree"))
    ).first()[0]
    # xxhash64 is one-to-one on a single long, so hashing preserves the uniqueness of the serials.
    initial_label = F.when(F.col("serial") == hub_serial, _MIN_LONG).otherwise(
        F.xxhash64("serial")
    )
    labels = _initial_labels(graph.vertices.select("id", initial_label.alias("own")))
    propagation_edges = _build_propagation_edges(graph.edges, graph.vertices)
    for _ in range(CONTRACTION_HOPS):
        labels = _propagate_labels(
            propagation_edges, hint_shuffle_join(labels, graph.n_vertices), graph.hubs
        )
    return labels.selectExpr("id", "if(ancestor = descendant, ancestor, own) AS core")


def _initial_labels(vertices: DataFrame) -> DataFrame:
    return vertices.selectExpr("id", "own", "own AS ancestor", "own AS descendant")


def _build_propagation_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (id, target, way) for forward edges (1), reverse edges (-1) and self-loops (0)."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, 1, dst, src, -1) AS (id, target, way)"
    )
    return bidirectional_edges.unionByName(
        vertices.selectExpr("id", "id AS target", "0 AS way")
    )


def _propagate_labels(
    propagation_edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Propagate ancestor labels one hop forward and descendant labels one hop backward."""
    messages = salted_join(propagation_edges, labels, ["id"], hot_keys).groupBy(
        F.col("target").alias("id")
    )
    return messages.agg(
        F.expr("min(own) FILTER (WHERE way = 0) AS own"),
        F.expr("min(ancestor) FILTER (WHERE way >= 0) AS ancestor"),
        F.expr("min(descendant) FILTER (WHERE way <= 0) AS descendant"),
        F.expr("min(ancestor) FILTER (WHERE way = 0) AS old_ancestor"),
        F.expr("min(descendant) FILTER (WHERE way = 0) AS old_descendant"),
    )


def _find_component_leaders(edges: Stored, max_steps: int) -> DataFrame:
    """Return (core, leader) from (src, dst, part) edges. Cores in one component share a leader."""
    max_task_rows = settings.task_rows(edges.frame.sparkSession)
    is_small = F.col("count") <= max_task_rows
    is_resolved = F.col("ancestor") == F.col("descendant")
    results = []
    for _ in range(max_steps):
        if edges.rows <= max_task_rows:
            return reduce(
                DataFrame.unionByName,
                results,
                _solve_partitions_locally(edges.frame, tasks=1),
            )
        edges_with_counts = skew_aware_join(
            edges, edges.frame.groupBy("part").count(), ["part"]
        )
        results.append(
            _solve_partitions_locally(
                edges_with_counts.filter(is_small),
                math.ceil(edges.rows / max_task_rows),
            )
        )

        remaining_edges = Stored(
            edges_with_counts.filter(~is_small).select("src", "dst"), "edges"
        )
        labels, hot_keys = _propagate_until_converged(remaining_edges, max_steps)
        results.append(
            labels.filter(is_resolved).selectExpr("id AS core", "ancestor AS leader")
        )
        partitions = labels.filter(~is_resolved).selectExpr(
            "id", "xxhash64(ancestor, descendant) part"
        )
        internal_edges = join_both_endpoints(
            remaining_edges.frame, partitions, hot_keys
        ).filter("src_part = dst_part")
        edges = Stored(
            internal_edges.selectExpr("src", "dst", "src_part AS part"), "edges"
        )
        remaining_edges.release()
    raise NotConverged(f"Components are unfinished after {max_steps} cuts")


def _propagate_until_converged(
    edges: Stored, max_steps: int
) -> tuple[DataFrame, HotKeys]:
    """Return the converged ancestor and descendant labels, and the hot keys among the vertices."""
    vertices = edges.frame.selectExpr("explode(array(src, dst)) AS id").distinct()
    propagation_edges = Stored(
        _build_propagation_edges(edges.frame, vertices),
        "arcs",
        n_vertices=F.count_if(F.col("way") == 0),
    )
    hot_keys = find_hot_keys(
        propagation_edges.frame, ["id"], at_most=propagation_edges.rows
    )
    labels = _initial_labels(
        propagation_edges.frame.filter("way = 0").selectExpr("id", "id AS own")
    )
    labels_changed = F.expr(
        "bool_or(ancestor < old_ancestor OR descendant < old_descendant)"
    )
    previous_labels = None
    for _ in range(max_steps):
        for _ in range(HOPS_PER_STEP):
            labels = _propagate_labels(
                propagation_edges.frame,
                hint_shuffle_join(labels, propagation_edges["n_vertices"]),
                hot_keys,
            )
        stored_labels = Stored(labels, "labels", moved=labels_changed)
        if previous_labels:
            previous_labels.release()
        if not stored_labels["moved"]:
            propagation_edges.release()
            return stored_labels.frame, hot_keys
        labels = _jump_pointers(stored_labels)
        previous_labels = stored_labels
    raise NotConverged(f"Component labels have not settled after {max_steps} steps")


def _jump_pointers(stored_labels: Stored) -> DataFrame:
    """Apply pointer jumping to ancestor and descendant labels to converge faster on long paths."""
    labels = stored_labels.frame.drop("old_ancestor", "old_descendant")
    for label_col in ("ancestor", "descendant"):
        lookup = stored_labels.frame.selectExpr(
            f"id AS {label_col}", f"{label_col} AS further"
        )
        hot_keys = find_hot_keys(
            stored_labels.frame, [label_col], at_most=stored_labels.rows
        )
        labels = salted_join(labels, lookup, [label_col], hot_keys)
        labels = labels.drop(label_col).withColumnRenamed("further", label_col)
    return labels


def _solve_partitions_locally(edges: DataFrame, tasks: int) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = _kosaraju_components(
            edge for batch in batches for edge in zip(*batch.to_pydict().values())
        )
        if leaders:
            yield pa.record_batch(
                {"core": list(leaders), "leader": list(leaders.values())}
            )

    partitioned_edges = edges.repartition(tasks, "part").select("src", "dst")
    return partitioned_edges.mapInArrow(solve_partition, "core long, leader long")


def _kosaraju_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex to its component leader with an iterative, in-memory Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    forward_stack = [(vertex, False) for vertex in successors]
    while forward_stack:
        vertex, is_expanded = forward_stack.pop()
        if is_expanded:
            postorder.append(vertex)
        elif vertex not in visited:
            visited.add(vertex)
            forward_stack.append((vertex, True))
            forward_stack.extend((successor, False) for successor in successors[vertex])

    leaders = {}
    reverse_stack = [(vertex, vertex) for vertex in postorder]
    while reverse_stack:
        vertex, leader = reverse_stack.pop()
        if vertex not in leaders:
            leaders[vertex] = leader
            reverse_stack.extend(
                (predecessor, leader) for predecessor in predecessors[vertex]
            )
    return leaders
