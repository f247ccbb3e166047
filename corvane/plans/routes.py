"""Jobs that process flight segment records and the route graph built from them.

Every non-null origin or destination code is an airport, and every record with both is one
directed edge, including duplicates and self-loops. Codes and names are compared by exact match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.information import total
from corvane.operators.graph import components, model, triangles
from corvane.operators.graph.distances import landmark_distances
from corvane.operators.graph.leaders import top_vertices
from corvane.operators.graph.model import Graph
from corvane.operators.graph.pagerank import converged_pagerank, pagerank
from corvane.operators.ordering import score_desc, add_row_numbers, top_k_per_group
from corvane.operators.sampling import sample_rows
from corvane.sources.csv_files import read_csv_with_header
from corvane.sources.tables import read_table, write_table
from corvane.workspace import Stored, cleaned_up, new_temp_path

_SMALL_INTEGER = (r"\A[0-9]{1,4}\z", "int")
_DECIMAL = (r"\A-?[0-9]+(\.[0-9]+)?\z", "double")
_TEXT_COLUMNS = ("origin", "origin_city_name", "dest", "dest_city_name", "carrier")
_NUMBER_COLUMNS = {
    "report_year": _SMALL_INTEGER,
    "report_month": _SMALL_INTEGER,
    "flights": _DECIMAL,
    "passengers": _DECIMAL,
    "distance": _DECIMAL,
}


def route_edges(segments: DataFrame) -> DataFrame:
    """Convert segment records to (src, dst) edges."""
    return segments.selectExpr("origin AS src", "dest AS dst")


def named_route_edges(segments: DataFrame) -> DataFrame:
    """Convert segment records to (src, dst, src_name, dst_name) edges with city names."""
    return segments.selectExpr(
        "origin AS src",
        "dest AS dst",
        "origin_city_name AS src_name",
        "dest_city_name AS dst_name",
    )


def _city_edges(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("origin_city_name AS src", "dest_city_name AS dst")


def rename_to_flight_columns(df: DataFrame) -> DataFrame:
    """Rename generic graph columns to airport, city, origin and dest."""
    column_mapping = {"id": "airport", "name": "city", "src": "origin", "dst": "dest"}
    return df.withColumnsRenamed(column_mapping)


def report_route_graph(
    spark: SparkSession, segments: str, k: int = 5, multi_line: bool = False
) -> DataFrame:
    """Read segment CSV files and rank the top k airports by each of five graph metrics.

    The files are scanned once. Enable ``multi_line`` if fields contain line breaks; each file is
    then read by a single task.
    """
    output = new_temp_path(spark, "report")
    with cleaned_up(spark):
        graph = Graph.build(
            named_route_edges(read_csv_with_header(spark, segments, multi_line))
        )
        report = write_table(rename_to_flight_columns(top_vertices(graph, k)), output)
    return report.coalesce(1).sortWithinPartitions("measure", "rank")


def load_segments(
    spark: SparkSession,
    segments: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read segment CSV files as strings, cast the numeric columns and write a typed table.

    Values that do not match the expected numeric format become null; ``n_bad`` counts them per row.
    """
    numeric_cols = {
        name: _parse_number(name, *rule) for name, rule in _NUMBER_COLUMNS.items()
    }
    invalid_flags = [
        F.col(name).isNotNull() & value.isNull() for name, value in numeric_cols.items()
    ]
    typed_segments = read_csv_with_header(spark, segments, multi_line).select(
        *_TEXT_COLUMNS,
        *[value.alias(name) for name, value in numeric_cols.items()],
        total(is_invalid.cast("int") for is_invalid in invalid_flags).alias("n_bad"),
    )
    return write_table(typed_segments, output)


def _parse_number(name: str, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(name)
    return F.when(trimmed.rlike(pattern), trimmed.cast(data_type))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_segments")


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.build(route_edges(_segments(spark, data_dir)))


def _build_airport_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.build(named_route_edges(_segments(spark, data_dir)))


def _with_city(df: DataFrame, graph: Graph) -> DataFrame:
    return rename_to_flight_columns(graph.vertices.select("id", "name").join(df, "id"))


def airport_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertex table with one city name and a count of name variants per airport."""
    names = model.vertex_names(named_route_edges(_segments(spark, data_dir)))
    return write_table(rename_to_flight_columns(names), output)


def route_edge_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table with each route's segment count and share of its origin's out-degree."""
    routes = model.normalize_edge_weights(_graph(spark, data_dir)).withColumnRenamed(
        "weight", "n_edges"
    )
    return write_table(rename_to_flight_columns(routes), output)


def route_endpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination-only airports, which a vertex list built from origins would miss."""
    routes = Stored(
        model.aggregate_duplicate_rows(route_edges(_segments(spark, data_dir))),
        "routes",
    ).frame
    unmatched = model.find_unmatched_endpoints(
        routes.dropna(), routes.selectExpr("src AS id").distinct()
    )
    return rename_to_flight_columns(unmatched).withColumnRenamed(
        "n_neighbours", "n_origins"
    )


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming and outgoing segments of every airport."""
    return rename_to_flight_columns(
        model.degrees(route_edges(_segments(spark, data_dir)))
    )


def city_degree_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top k cities by out-degree and by in-degree, aggregated across their airports."""
    edges = _city_edges(_segments(spark, data_dir))
    degrees = model.degrees(edges).unpivot(
        "id", ["out_degree", "in_degree"], "measure", "degree"
    )
    top_cities = top_k_per_group(
        degrees.filter("degree > 0"), ["measure"], [F.desc("degree"), "id"], k
    )
    return top_cities.selectExpr("measure", "rank", "id AS city", "degree")


def city_graph_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank cities by all five graph metrics, treating each city's airports as one vertex."""
    graph = Graph.build(_city_edges(_segments(spark, data_dir)))
    return top_vertices(graph, k).selectExpr("measure", "rank", "id AS city", "score")


def carrier_top_airports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each carrier's top k airports by outgoing segment count."""
    valid_segments = (
        _segments(spark, data_dir).select("carrier", "origin", "dest").dropna()
    )
    airport_stats = valid_segments.groupBy(
        "carrier", F.col("origin").alias("airport")
    ).agg(
        F.count("*").alias("out_degree"),
        F.count_distinct("dest").alias("n_destinations"),
    )
    top_airports = top_k_per_group(
        airport_stats, ["carrier"], [F.desc("out_degree"), "airport"], k
    )
    return top_airports.select(
        "carrier", "rank", "airport", "out_degree", "n_destinations"
    )


def segment_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of edges, sampling duplicate edges independently."""
    return sample_rows(
        _segments(spark, data_dir).select("origin", "dest").dropna(), fraction, seed
    )


def airport_destinations_approx(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Return each airport's approximate distinct destination count and exact out-degree.

    The HLL sketch has at most ``2 ** sketch_bits`` registers; 13 bits give a 1.2% standard error.
    """
    edges = _segments(spark, data_dir).select("origin", "dest").dropna()
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("dest"), sketch_bits)
    return edges.groupBy(F.col("origin").alias("airport")).agg(
        F.count("*").alias("out_degree"),
        F.hll_sketch_estimate(sketch).alias("n_destinations_estimate"),
    )


def airport_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10, reset: float = 0.15
) -> DataFrame:
    """Compute each airport's PageRank using a fixed number of iterations."""
    return rename_to_flight_columns(
        pagerank(_graph(spark, data_dir), iterations, reset)
    )


def airport_pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-3, reset: float = 0.15
) -> DataFrame:
    """Compute each airport's PageRank to convergence, raising an error if it does not converge."""
    return rename_to_flight_columns(
        converged_pagerank(_graph(spark, data_dir), tolerance, reset)
    )


def yearly_pagerank_leaders(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top k airports per year by PageRank on that year's subgraph.

    Vertices are keyed by (report_year, airport), so a single PageRank run covers all years.
    """

    def build_vertex_id(airport_col: str) -> Column:
        return F.when(
            F.col(airport_col).isNotNull(),
            F.struct("report_year", F.col(airport_col).alias("airport")),
        )

    segments = _segments(spark, data_dir).filter(F.col("report_year").isNotNull())
    graph = Graph.build(
        segments.select(
            build_vertex_id("origin").alias("src"), build_vertex_id("dest").alias("dst")
        )
    )
    ranks = pagerank(graph, within=F.col("id.report_year")).select("id.*", "pagerank")
    top_airports = top_k_per_group(
        ranks, ["report_year"], [score_desc("pagerank"), "airport"], k
    )
    return top_airports.select("report_year", "rank", "airport", "pagerank")


def airport_hub_distances(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute each airport's shortest-path hop counts to and from the top k hubs by out-degree."""
    graph = _graph(spark, data_dir)
    hubs = (
        graph.vertices.filter("out_degree > 0")
        .orderBy(F.desc("out_degree"), "id")
        .limit(k)
    )
    return landmark_distances(graph, hubs).toDF(
        "airport", "hub", "legs_to_hub", "legs_from_hub"
    )


def airport_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to its strongly connected component."""
    graph = _build_airport_graph(spark, data_dir)
    return _with_city(components.strongly_connected_components(graph), graph)


def strong_component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank strongly connected components by size and count internal, inbound and outbound edges."""
    graph = _graph(spark, data_dir)
    edge_counts = components.component_edge_counts(
        graph, components.strongly_connected_components(graph)
    )
    ranked = add_row_numbers(edge_counts, [F.desc("size"), "component"], "rank")
    return ranked.selectExpr(
        "component", "rank", "size AS n_airports", "n_inner", "n_in", "n_out"
    )


def sampled_strong_components(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Label sampled edges with their endpoints' strongly connected components.

    Components are computed on the sample, giving a quick view of the high-traffic network.
    """
    graph = Graph.build(route_edges(segment_sample(spark, data_dir, fraction, seed)))
    component_labels = components.strongly_connected_components(graph)
    return model.join_both_endpoints(
        graph.edges, component_labels, graph.hubs
    ).selectExpr(
        "src AS origin",
        "dst AS dest",
        "weight AS n_sampled",
        "src_component AS origin_component",
        "dst_component AS dest_component",
    )


def airport_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each airport, an indicator of densely connected regions."""
    graph = _build_airport_graph(spark, data_dir)
    return _with_city(triangles.triangle_counts(graph), graph)


def triangle_total_approx(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Estimate the total triangle count by sampling undirected edges, with a 2% standard error."""
    estimate = triangles.estimate_triangles(_graph(spark, data_dir), seed=seed)
    return estimate.withColumnRenamed("n_vertices", "n_airports")
