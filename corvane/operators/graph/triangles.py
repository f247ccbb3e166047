"""Triangle counting, ignoring edge direction, duplicate edges and self-loops.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. With m edges,
this bounds every out-degree by sqrt(2m), regardless of hub size, and each triangle is found
exactly once: as a common out-neighbour of an edge's two endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.graph.model import Graph, join_both_endpoints
from corvane.operators.sampling import uniform
from corvane.sources.tables import local_table
from corvane.workspace import Stored


def triangle_counts(graph: Graph) -> DataFrame:
    """Return (id, triangles) for every vertex, including those with no triangles."""
    edges = _orient_edges(graph)
    common_neighbours = _close(graph, edges.frame, _build_adjacency_lists(edges).frame)
    partial_counts = common_neighbours.selectExpr(
        "size(thirds) AS n", "posexplode(concat(ends, thirds)) AS (corner, serial)"
    ).selectExpr("serial", "if(corner < 2, n, 1) AS triangles")
    counts = partial_counts.groupBy("serial").agg(F.sum("triangles").alias("triangles"))
    all_vertices = graph.vertices.join(counts, "serial", "left")
    return all_vertices.selectExpr("id", "zeroifnull(triangles) AS triangles")


def estimate_triangles(
    graph: Graph,
    standard_error: float = 0.02,
    first_sample: int = 100_000,
    seed: int = 1,
) -> DataFrame:
    """Return one row (n_vertices, n_links, triangles_estimate), estimated by edge sampling.

    The sample starts at about ``first_sample`` edges and grows until the relative standard error
    meets the target even in the worst case, where triangles are concentrated on as few edges as
    possible. A graph with few triangles is therefore counted exactly.
    """
    edges = _orient_edges(graph)
    adjacency = _build_adjacency_lists(edges)
    threshold = (adjacency["widest"] or 0) / standard_error**2
    fraction = min(1.0, first_sample / max(edges.rows, 1))
    while True:
        sample = edges.frame.filter(uniform(seed, "src", "dst") < fraction)
        n_found = (
            _close(graph, sample, adjacency.frame)
            .agg(F.sum(F.size("thirds")))
            .first()[0]
            or 0
        )
        if n_found >= threshold * (1 - fraction):
            break
        fraction = min(
            1.0, fraction * max(2.0, threshold / (n_found + threshold * fraction))
        )
    return local_table(
        graph.vertices.sparkSession,
        [(graph.n_vertices, edges.rows, round(n_found / fraction))],
        "n_vertices long, n_links long, triangles_estimate long",
    )


def _orient_edges(graph: Graph) -> Stored:
    edges = (
        graph.edges.filter(F.col("src") != F.col("dst"))
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").count()
    )
    vertices = degrees.join(graph.vertices.select("id", "serial"), "id")
    forward = "struct(src, dst, array(src_serial, dst_serial) AS ends)"
    backward = "struct(dst AS src, src AS dst, array(dst_serial, src_serial) AS ends)"
    oriented = join_both_endpoints(edges, vertices, graph.hubs).selectExpr(
        f"if(src_count <= dst_count, {forward}, {backward}) AS link"
    )
    return Stored(oriented.select("link.*"), "links")


def _build_adjacency_lists(edges: Stored) -> Stored:
    by_source = edges.frame.groupBy(F.col("src").alias("id"))
    adjacency = by_source.agg(F.collect_list(F.col("ends")[1]).alias("targets"))
    return Stored(adjacency, "targets", widest=F.max(F.size("targets")))


def _close(graph: Graph, edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return (ends, thirds): the serials of each edge's endpoints and common out-neighbours."""
    return join_both_endpoints(edges, adjacency, graph.hubs).select(
        "ends", F.array_intersect("src_targets", "dst_targets").alias("thirds")
    )
