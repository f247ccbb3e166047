"""Route metrics updated incrementally from the flight segment stream."""

from pyspark.sql import DataFrame, SparkSession

from corvane.operators.graph.model import degrees
from corvane.plans.routes import rename_to_flight_columns, route_edges
from corvane.sources.tables import stream_table
from corvane.streaming.runner import Target
from corvane.streaming.sinks import stream_aggregate_to_table


def stream_airport_degrees(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain inbound and outbound segment counts per airport. Late data is never dropped."""
    counts = rename_to_flight_columns(
        degrees(route_edges(stream_table(spark, data_dir, "flight_segments")))
    )
    return stream_aggregate_to_table(counts, ["airport"], target or Target.fresh(spark))
