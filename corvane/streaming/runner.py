"""Streaming query lifecycle: start a query, await completion, and always stop it."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from corvane.workspace import new_temp_path


@dataclass(frozen=True)
class Target:
    """Output, checkpoint and trigger settings for a stream. Reusing a target resumes the stream.

    An ``interval`` such as "5 seconds" sets a processing-time trigger; without one, micro-batches
    run back to back. The stream stops once all available input is processed, unless ``follow`` is
    set, in which case it watches for new files indefinitely.
    With ``prune``, a run deletes the batch directories it wrote once snapshots supersede them.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    follow: bool = False
    prune: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Target":
        """Create a target with new paths in the shared directory, to run a stream from scratch."""
        return cls(
            new_temp_path(spark, "stream-output"),
            new_temp_path(spark, "stream-checkpoint"),
        )


def run_stream(writer: DataStreamWriter, target: Target) -> None:
    """Run a streaming query from its checkpoint to completion, stopping it even on failure."""
    if target.interval or target.follow:
        writer = writer.trigger(processingTime=target.interval or "0 seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", target.checkpoint).start()
    try:
        if target.interval and not target.follow:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
