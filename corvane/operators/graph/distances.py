"""Shortest-path hop counts between a few landmarks and all vertices, using breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.graph.model import Graph
from corvane.operators.skew import salted_join
from corvane.workspace import Stored


def landmark_distances(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return (id, landmark, to_landmark, from_landmark) for each vertex and landmark ``id``.

    A distance is null if no path exists. All searches, in both directions, advance together by
    one hop per iteration until none of them reaches a new vertex.
    """
    arcs = graph.edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, next, onward)"
    )
    sources = landmarks.selectExpr(
        "id",
        "id AS landmark",
        "explode(array(true, false)) AS outbound",
        "0 AS distance",
    )
    visited = Stored(sources, "distances")
    for distance in count(1):
        frontier = visited.frame.filter(F.col("distance") == distance - 1)
        hops = salted_join(arcs, frontier, ["id"], graph.hubs).filter(
            "onward = outbound"
        )
        paths = visited.frame.union(
            hops.select("next", "landmark", "outbound", F.lit(distance))
        )
        shortest = paths.groupBy("id", "landmark", "outbound").agg(
            F.expr("min(distance) distance")
        )
        previous = visited
        visited = Stored(shortest, "distances", farthest=F.max("distance"))
        previous.release()
        if visited["farthest"] != distance:
            break
    landmark_ids = (
        visited.frame.filter("distance = 0").agg(F.collect_set("landmark")).scalar()
    )
    all_pairs = graph.vertices.select("id", F.explode(landmark_ids).alias("landmark"))
    by_pair = visited.frame.unionByName(all_pairs, allowMissingColumns=True).groupBy(
        "id", "landmark"
    )
    return by_pair.agg(
        F.expr("min(distance) FILTER (WHERE NOT outbound) AS to_landmark"),
        F.expr("min(distance) FILTER (WHERE outbound) AS from_landmark"),
    )
