"""PageRank using iterative joins and aggregations.

Every vertex starts with rank 1. Each iteration sets the rank to ``reset + (1 - reset) * inflow``,
where each source distributes its rank over its outgoing edges and dangling vertices contribute
nothing. Ranks are normalized to a mean of 1 once, after the last iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.operators.graph.model import Graph, NotConverged, join_both_endpoints
from corvane.operators.skew import hint_shuffle_join, find_hot_keys, salted_join
from corvane.workspace import Stored

# Iterations between checkpoints. They run as one query plan, which shuffles the links only once.
CHECKPOINT_INTERVAL = 10


def pagerank(
    graph: Graph,
    iterations: int = 10,
    reset: float = 0.15,
    within: Column | None = None,
) -> DataFrame:
    """Return (id, pagerank) after a fixed number of iterations.

    To process disjoint graphs in one run, pass ``within``, an expression on ``id`` that
    identifies each vertex's graph. Each graph is then normalized separately.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    state = _PageRankState(graph, reset)
    for completed in range(0, iterations, CHECKPOINT_INTERVAL):
        state.advance(min(CHECKPOINT_INTERVAL, iterations - completed))
    ranks = state.finish()
    return (
        ranks
        if within is None
        else _normalize_per_graph(ranks, within, graph.n_vertices)
    )


def converged_pagerank(
    graph: Graph,
    tolerance: float = 1e-3,
    reset: float = 0.15,
    max_iterations: int = 400,
) -> DataFrame:
    """Return (id, pagerank) with each rank's relative error guaranteed within ``tolerance``."""
    state = _PageRankState(graph, reset)
    for _ in range(0, max_iterations, CHECKPOINT_INTERVAL):
        state.advance(CHECKPOINT_INTERVAL)
        if state.error_bound() <= tolerance:
            return state.finish()
    raise NotConverged(f"PageRank has not settled after {max_iterations} iterations")


class _PageRankState:
    """The links and current ranks, both keyed by vertex ``serial``."""

    def __init__(self, graph: Graph, reset: float) -> None:
        if not 0 < reset <= 1:
            raise ValueError(
                f"The reset probability must lie above 0 and up to 1, not {reset}"
            )
        vertices = graph.vertices.select("id", "serial", "out_degree")
        transitions = join_both_endpoints(graph.edges, vertices, graph.hubs).selectExpr(
            "src_serial AS serial",
            "dst_serial AS target",
            "weight / src_out_degree AS share",
        )
        # Zero-weight self-loops keep every vertex in the aggregation without an outer join.
        self_loops = graph.vertices.selectExpr(
            "serial", "serial AS target", "0D AS share"
        )
        self._links = Stored(transitions.unionByName(self_loops), "links")
        self._hubs = find_hot_keys(
            self._links.frame, ["serial"], at_most=graph.peak_load
        )
        self._graph, self._reset = graph, reset
        self._values: Stored | None = None

    def advance(self, iterations: int) -> None:
        """Run ``iterations`` rank updates, one shuffle each, and replace the last checkpoint."""
        new_rank = self._reset + (1 - self._reset) * F.expr("sum(share * value)")
        previous_rank = F.expr("max(value) FILTER (WHERE serial = target)")
        aggregations = new_rank.alias("value"), F.abs(new_rank - previous_rank).alias(
            "change"
        )
        target = F.col("target").alias("serial")

        previous = self._values
        ranks = (
            previous.frame
            if previous
            else self._graph.vertices.selectExpr("serial", "1D AS value")
        )
        for _ in range(iterations):
            source_ranks = hint_shuffle_join(ranks, self._graph.n_vertices)
            contributions = salted_join(
                self._links.frame, source_ranks, ["serial"], self._hubs
            )
            ranks = contributions.groupBy(target).agg(*aggregations)
        self._values = Stored(
            ranks,
            "pagerank",
            mean=F.coalesce(F.avg("value"), F.lit(1.0)),
            mean_change=F.avg("change"),
            largest_change=F.max("change"),
        )
        if previous:
            previous.release()

    def error_bound(self) -> float:
        """Return an upper bound on the relative error of any normalized rank.

        The converged rank results from propagating ``reset`` from every vertex, and the error
        from propagating the latest deltas, so their ratio bounds the relative error.
        Normalization adds the error of the mean.
        """
        if not self._values.rows:
            return 0.0
        rank_error = self._values["largest_change"] / self._reset
        mean_error = self._values["mean_change"] / self._reset / self._values["mean"]
        return (1 + rank_error) * (1 + mean_error) - 1

    def finish(self) -> DataFrame:
        self._links.release()
        normalized = (F.col("value") / self._values["mean"]).alias("pagerank")
        return self._graph.vertices.join(self._values.frame, "serial").select(
            "id", normalized
        )


def _normalize_per_graph(
    ranks: DataFrame, within: Column, n_vertices: int
) -> DataFrame:
    with_graph = ranks.withColumn("graph", within)
    means = with_graph.groupBy("graph").agg(F.avg("pagerank").alias("mean"))
    hot_keys = find_hot_keys(with_graph, ["graph"], at_most=n_vertices)
    with_mean = salted_join(with_graph, means, ["graph"], hot_keys)
    return with_mean.selectExpr("id", "pagerank / mean AS pagerank")
