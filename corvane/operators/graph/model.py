"""A directed multigraph as vertex and edge tables, with parallel edges aggregated into weights."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.skew import HotKeys, find_hot_keys, salted_join
from corvane.workspace import Stored


class NotConverged(RuntimeError):
    """An iterative algorithm reached its iteration limit without converging."""


@dataclass(frozen=True)
class Graph:
    """``vertices`` (id, name, in_degree, out_degree, serial) and ``edges`` (src, dst, weight).

    ``serial`` is a surrogate key. A pair of vertices may have several edge rows, whose weights
    are additive. ``peak_load`` is an upper bound on the edge rows per vertex, and ``hubs`` are
    the hot keys: vertices with too many edge rows for one task.
    """

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int
    peak_load: int
    hubs: HotKeys

    @classmethod
    def build(cls, df: DataFrame) -> "Graph":
        """Build a graph in one scan of (src, dst) rows, with optional src_name and dst_name.

        Every non-null endpoint becomes a vertex and takes the smallest of its names. Rows with
        two non-null endpoints become edges.
        """
        weighted = Stored(aggregate_duplicate_rows(df), "edges")
        vertex_stats = (
            explode_endpoints(weighted.frame)
            .groupBy("id")
            .agg(
                F.expr(
                    "min(name) AS name"
                    if "src_name" in df.columns
                    else "string(NULL) AS name"
                ),
                F.expr("sum(if(is_edge AND NOT is_source, weight, 0)) AS in_degree"),
                F.expr("sum(if(is_edge AND is_source, weight, 0)) AS out_degree"),
                F.expr("count(*) AS load"),
            )
        )
        with_serial = vertex_stats.withColumn("serial", F.monotonically_increasing_id())
        vertices = Stored(with_serial, "vertices", peak=F.max("load"))
        return cls(
            vertices=vertices.frame.drop("load"),
            edges=weighted.frame.select("src", "dst", "weight").dropna(),
            n_vertices=vertices.rows,
            peak_load=vertices["peak"] or 0,
            hubs=find_hot_keys(vertices.frame, ["id"], vertices["peak"], weight="load"),
        )


def aggregate_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``weight``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("weight"))


def explode_endpoints(df: DataFrame) -> DataFrame:
    """Return one row per non-null endpoint, adding its ``id``, ``name`` and ``is_source``."""
    has_names = "src_name" in df.columns
    src_name, dst_name = (
        ("src_name", "dst_name") if has_names else ("string(NULL)", "string(NULL)")
    )
    return df.selectExpr(
        "*",
        "src IS NOT NULL AND dst IS NOT NULL AS is_edge",
        f"stack(2, src, {src_name}, true, dst, {dst_name}, false) AS (id, name, is_source)",
    ).filter(F.col("id").isNotNull())


def vertex_names(df: DataFrame) -> DataFrame:
    """Return (id, name, n_names): each vertex's smallest name and its distinct name count."""
    names_by_id = explode_endpoints(df).select("id", "name").distinct().groupBy("id")
    return names_by_id.agg(
        F.min("name").alias("name"), F.count("name").alias("n_names")
    )


def degrees(df: DataFrame) -> DataFrame:
    """Return (id, in_degree, out_degree) for vertices that have edges. Supports streaming input."""
    return (
        explode_endpoints(df)
        .filter("is_edge")
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_source")).alias("in_degree"),
            F.count_if("is_source").alias("out_degree"),
        )
    )


def join_endpoint(
    edges: DataFrame, endpoint: str, vertices: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Join vertex columns to edges on 'src' or 'dst', naming them ``<endpoint>_<column>``."""
    aliases = [
        endpoint if column == "id" else f"{endpoint}_{column}"
        for column in vertices.columns
    ]
    return salted_join(edges, vertices.toDF(*aliases), [endpoint], hubs)


def join_both_endpoints(
    edges: DataFrame, vertices: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Apply `join_endpoint` to both the source and the destination."""
    return join_endpoint(
        join_endpoint(edges, "src", vertices, hubs), "dst", vertices, hubs
    )


def normalize_edge_weights(graph: Graph) -> DataFrame:
    """Return (src, dst, weight, share), where ``share`` sums to 1 over each source's edges."""
    edges = join_endpoint(
        graph.edges, "src", graph.vertices.select("id", "out_degree"), graph.hubs
    )
    return edges.selectExpr("src", "dst", "weight", "weight / src_out_degree AS share")


def find_unmatched_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (id, n_edges, n_neighbours) for endpoints of weighted edges not in ``vertices``."""
    endpoints = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbour)", "weight"
    )
    endpoint_stats = endpoints.groupBy("id").agg(
        F.sum("weight").alias("n_edges"),
        F.count_distinct("neighbour").alias("n_neighbours"),
    )
    return endpoint_stats.join(vertices, "id", "left_anti")
