"""Top-k vertex rankings across all graph metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.concurrency import run_concurrently
from corvane.operators.graph.components import (
    component_sizes,
    strongly_connected_components,
)
from corvane.operators.graph.model import Graph, find_unmatched_endpoints
from corvane.operators.graph.pagerank import pagerank
from corvane.operators.graph.triangles import triangle_counts
from corvane.operators.ordering import score_desc, top_k_per_group


def top_vertices(graph: Graph, k: int = 5) -> DataFrame:
    """Return the top ``k`` vertices by degree, PageRank, component size and triangle count.

    The output columns are (measure, rank, id, name, score). A component is represented by its
    smallest id. Raises ValueError if an edge references an unknown vertex.
    """
    n_unmatched, ranks, components, triangles = run_concurrently(
        graph.vertices.sparkSession,
        [
            lambda: find_unmatched_endpoints(graph.edges, graph.vertices).count(),
            lambda: pagerank(graph),
            lambda: strongly_connected_components(graph),
            lambda: triangle_counts(graph),
        ],
    )
    if n_unmatched:
        raise ValueError(f"{n_unmatched} edge endpoints are not among the vertices")
    measures = {
        "out_degree": graph.vertices.select("id", "out_degree").filter(
            "out_degree > 0"
        ),
        "in_degree": graph.vertices.select("id", "in_degree").filter("in_degree > 0"),
        "pagerank": ranks,
        "component_size": component_sizes(components),
        "triangles": triangles,
    }
    scores = [
        measure_df.toDF("id", "score").withColumn("measure", F.lit(measure))
        for measure, measure_df in measures.items()
    ]
    order = [score_desc("score"), "id"]
    top_scores = top_k_per_group(reduce(DataFrame.union, scores), ["measure"], order, k)
    with_names = graph.vertices.join(top_scores, "id").select(
        "measure", "rank", "id", "name", "score"
    )
    return with_names.repartition(1).sortWithinPartitions("measure", "rank")
