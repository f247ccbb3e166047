import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.graph import model, triangles
from corvane.operators.graph.components import strongly_connected_components
from corvane.operators.graph.model import Graph, NotConverged
from corvane.operators.graph.pagerank import converged_pagerank, pagerank
from corvane.plans import routes, routes_sql
from corvane.sources.csv_files import write_csv
from corvane.sources.tables import local_table, read_table
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, configured, get_sorted_rows, run_sql

EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 5), (1, 6)]


def build_graph(spark, edges) -> Graph:
    return Graph.build(local_table(spark, edges, "src long, dst long"))


def write_flight_segments(tmp_path, edges) -> str:
    segments = [(src, None, dst, *[None] * 7) for src, dst in edges]
    return write_tables(tmp_path, flight_segments=segments)


def make_cycle_edges(vertices) -> list[tuple]:
    return list(zip(vertices, [*vertices[1:], vertices[0]]))


def test_pagerank_includes_duplicate_edges_self_loops_and_isolated_vertices(spark):
    ranks_df = pagerank(build_graph(spark, [*EDGES, (7, None)]))
    assert [rank for _, rank in get_sorted_rows(ranks_df)] == pytest.approx(
        [0.498062, 0.505687, 0.653286, 1.767572, 2.991926, 0.363052, 0.220416], abs=1e-6
    )


def test_pagerank_continues_from_checkpointed_ranks(spark):
    assert_same_rows(
        pagerank(build_graph(spark, EDGES), 13), brute_force.pagerank(EDGES, 13).items()
    )


def test_converged_pagerank_matches_reference_within_tolerance(spark, tmp_path):
    edges = [
        (str(a), str(b))
        for a, b in make_cycle_edges(range(9))
        + [(source, 0) for source in range(9, 40)]
    ]
    ranks_df = routes.airport_pagerank_converged(
        spark, write_flight_segments(tmp_path, edges)
    )
    assert dict(get_sorted_rows(ranks_df)) == pytest.approx(
        brute_force.pagerank(edges, 500), rel=1e-3
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(NotConverged):
        converged_pagerank(build_graph(spark, EDGES), max_iterations=10)


def make_complex_graph_edges() -> list[tuple]:
    """Build a long cycle, a directed chain of 4-cycles and a sparse random subgraph, with shuffled IDs."""
    rng = random.Random(2)
    edges = make_cycle_edges(range(150))
    for start in range(150, 230, 4):
        edges += make_cycle_edges(range(start, start + 4)) + [(start - 1, start)]
    edges += [(rng.randrange(230, 330), rng.randrange(225, 330)) for _ in range(150)]
    vertex_ids = rng.sample(range(330), 330)
    return [(vertex_ids[src], vertex_ids[dst]) for src, dst in edges]


@pytest.mark.parametrize(
    "task_rows", [10_000, 60], ids=["finished in a task", "cut into parts"]
)
def test_scc_handles_long_paths(spark, task_rows):
    edges = make_complex_graph_edges()
    with configured(spark, {settings.TASK_ROWS: task_rows}):
        components_df = strongly_connected_components(
            build_graph(spark, edges), max_steps=30
        )
        assert_same_rows(components_df, brute_force.strong_components(edges).items())


def test_scc_raises_when_not_converged(spark):
    with configured(spark, {settings.TASK_ROWS: 60}), pytest.raises(NotConverged):
        strongly_connected_components(
            build_graph(spark, make_cycle_edges(range(200))), max_steps=1
        )


def test_sampled_scc_is_exact_for_sampled_edges(spark, small_dir):
    rows = get_sorted_rows(routes.sampled_strong_components(spark, small_dir))
    expected = brute_force.strong_components([row[:2] for row in rows])
    assert all(row[3:] == (expected[row[0]], expected[row[1]]) for row in rows)
    sampled_edge_counts = Counter(
        get_sorted_rows(routes.segment_sample(spark, small_dir))
    )
    assert {row[:2]: row[2] for row in rows} == sampled_edge_counts


def test_reports_unmatched_source_and_destination_endpoints(spark):
    graph = build_graph(spark, EDGES)
    unmatched_df = model.find_unmatched_endpoints(
        graph.edges, graph.vertices.filter("id NOT IN (2, 6)")
    )
    assert get_sorted_rows(unmatched_df) == [(2, 3, 2), (6, 1, 1)]


def test_city_graph_report_matches_sql(spark, small_dir):
    expected = run_sql(routes_sql.CITY_GRAPH_REPORT, small_dir)
    assert_same_rows(routes.city_graph_report(spark, small_dir), expected)


def test_triangle_count_is_exact_for_small_graph(spark, small_dir):
    expected = get_sorted_rows(run_sql(routes_sql.EXACT_TRIANGLE_TOTAL, small_dir))
    assert get_sorted_rows(routes.triangle_total_approx(spark, small_dir)) == expected


def test_triangle_count_uses_adaptive_sampling_for_large_graph(spark):
    edges_df = spark.range(5_000).select(
        F.col("id").alias("src"),
        F.expr("explode(sequence(id + 1, id + 10))").alias("dst"),
    )
    graph = Graph.build(edges_df.withColumn("dst", F.col("dst") % 5_000))
    n_vertices, n_edges, estimate = triangles.estimate_triangles(
        graph, first_sample=500
    ).first()
    assert (n_vertices, n_edges) == (5_000, 50_000)
    assert estimate == pytest.approx(45 * 5_000, rel=0.1) and estimate != 45 * 5_000


def test_destination_estimates_are_within_ten_percent(spark, tmp_path):
    edges = [("hub", str(i % 20_000)) for i in range(30_000)] + [("a", ""), ("a", None)]
    estimates_df = routes.airport_destinations_approx(
        spark, write_flight_segments(tmp_path, edges)
    )
    assert get_sorted_rows(estimates_df) == [
        ("a", 1, 1),
        ("hub", 30_000, pytest.approx(20_000, rel=0.1)),
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (routes.report_route_graph, routes_sql.ROUTE_GRAPH_REPORT),
        (routes.load_segments, routes_sql.TYPED_SEGMENTS),
    ],
    ids=["report", "load"],
)
def test_jobs_match_sql_on_csv_input(spark, odd_dir, tmp_path, job, statement):
    write_csv(read_table(spark, odd_dir, "flight_segments"), str(tmp_path / "segments"))
    result_df = job(spark, str(tmp_path / "segments"), multi_line=True)
    assert_same_rows(result_df, run_sql(statement, odd_dir))


def test_load_segments_splits_single_file_across_tasks(spark, small_dir, tmp_path):
    write_csv(
        read_table(spark, small_dir, "flight_segments").coalesce(1), str(tmp_path)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        segments_df = routes.load_segments(spark, str(tmp_path))
    assert len(segments_df.inputFiles()) > 2
    assert_same_rows(segments_df, run_sql(routes_sql.TYPED_SEGMENTS, small_dir))


def test_load_segments_accepts_crlf_and_uppercase_headers(spark, odd_dir, tmp_path):
    header = [
        name.upper() for name in read_table(spark, odd_dir, "flight_segments").columns
    ]
    with open(tmp_path / "segments.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [header, ["A", "Aa, XX", "B", "Bb, XX", "C", 2020, 1, 2, 3, 4]]
        )
    segments_df = routes.load_segments(spark, str(tmp_path))
    assert get_sorted_rows(segments_df) == [
        ("A", "Aa, XX", "B", "Bb, XX", "C", 2020, 1, 2.0, 3.0, 4.0, 0)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hub_distances_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments = get_sorted_rows(
        run_sql("SELECT origin, dest FROM flight_segments", data_dir)
    )
    edges = [edge for edge in segments if None not in edge]
    out_degrees = Counter(src for src, _ in edges)
    expected = []
    for hub in sorted(
        out_degrees, key=lambda airport: (-out_degrees[airport], airport)
    )[:5]:
        inbound = brute_force.distances([edge[::-1] for edge in edges], hub)
        outbound = brute_force.distances(edges, hub)
        airports = {airport for segment in segments for airport in segment} - {None}
        expected += [
            (airport, hub, inbound.get(airport), outbound.get(airport))
            for airport in airports
        ]
    assert_same_rows(routes.airport_hub_distances(spark, data_dir), expected)
