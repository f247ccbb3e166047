"""Exactly-once streaming sinks backed by plain Parquet, with no table format required."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvane.operators.ordering import latest_per_key
from corvane.streaming.runner import Target, run_stream
from corvane.workspace import cleaned_up, hadoop_path

BatchTransform = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A merge-on-read table with one directory of changes per micro-batch, combined by ``merge``.

    A batch writes only its own rows, and a replayed batch overwrites its own directory, so writes
    are idempotent. Every ``snapshot_every`` batches, the table is compacted into a full snapshot
    to keep reads fast; older directories are then unused (see `prune`). ``merge`` must accept its
    own output as input. Without ``merge``, the table is append-only.
    """

    def __init__(
        self,
        location: str,
        schema: StructType | str,
        merge: BatchTransform | None = None,
        snapshot_every: int = 32,
    ) -> None:
        self._location = location.rstrip("/")
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._made: dict[int, str] = {}

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be passed directly to ``foreachBatch``."""
        spark = batch_df.sparkSession
        batches = self._committed(spark)
        if max(batches, default=batch_id) > batch_id:
            raise RuntimeError(f"{self._location} is ahead of this stream's checkpoint")
        kind, is_new = "changes", batch_id not in batches
        if self._merge and (batch_id + 1) % self._snapshot_every == 0:
            batches.pop(batch_id, None)
            kind = "snapshot"
            batch_df = self._merge(self._scan(spark, batches).unionByName(batch_df))
        writer = batch_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(kind, batch_id), mode="overwrite")
        if is_new:
            self._made[batch_id] = kind

    def prune(self, spark: SparkSession) -> None:
        """Delete the directories this instance wrote before its second most recent snapshot.

        Later directories are retained for active readers and for replaying the latest snapshot's
        batch. Directories from previous runs are never deleted; use storage lifecycle rules.
        """
        snapshot_ids = [
            batch_id for batch_id, kind in self._made.items() if kind == "snapshot"
        ]
        for batch_id in [
            batch_id
            for batch_id in self._made
            if batch_id < max(snapshot_ids[:-1], default=0)
        ]:
            file_system, path = hadoop_path(
                spark, self._folder(self._made.pop(batch_id), batch_id)
            )
            file_system.delete(path, True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of its latest committed batch."""
        df = self._scan(spark, self._committed(spark))
        return self._merge(df) if self._merge else df

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._location}/{kind}-{batch_id:010d}"

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        file_system, marker_glob = hadoop_path(spark, f"{self._location}/*-*/_SUCCESS")
        dir_names = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(marker_glob)
        ]
        matches = [
            re.fullmatch(r"(changes|snapshot)-(\d+)", name) for name in dir_names
        ]
        return {int(match[2]): match[1] for match in matches if match}

    def _scan(self, spark: SparkSession, batches: dict[int, str]) -> DataFrame:
        start_id = max(
            (batch_id for batch_id, kind in batches.items() if kind == "snapshot"),
            default=0,
        )
        paths = [
            self._folder(kind, batch_id)
            for batch_id, kind in batches.items()
            if batch_id >= start_id
        ]
        return spark.read.schema(self._schema).parquet(*paths)


def stream_to_table(
    stream_df: DataFrame, table: BatchTable, target: Target, transform: BatchTransform
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, write it to ``table``, and return the table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cleaned_up(batch_df.sparkSession):
            table.write(transform(batch_df), batch_id)
        if target.prune:
            table.prune(batch_df.sparkSession)

    run_stream(stream_df.writeStream.foreachBatch(process_batch), target)
    return table.read(stream_df.sparkSession)


def stream_aggregate_to_table(
    aggregated_df: DataFrame, keys: Sequence[str], target: Target
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows after each micro-batch, and return the table.

    No watermark is set because late data must never be dropped; the state has one row per key.
    """
    versioned_df = aggregated_df.withColumn("batch_id", F.lit(0).cast("long"))
    table = BatchTable(
        target.output,
        versioned_df.schema,
        lambda df: latest_per_key(df, keys, "batch_id"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
        if target.prune:
            table.prune(batch_df.sparkSession)

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        target,
    )
    return table.read(aggregated_df.sparkSession).drop("batch_id")


def get_or_create_artifact(
    spark: SparkSession,
    target: Target,
    name: str,
    create_artifact: Callable[[str], None],
) -> str:
    """Return the location of a model or index, creating it before the stream's first run.

    The artifact is stored under the checkpoint, so a restarted stream scores with the same one.
    """
    location = f"{target.checkpoint.rstrip('/')}/prepared/{name}"
    file_system, marker = hadoop_path(spark, f"{location}.complete")
    if not file_system.exists(marker):
        create_artifact(location)
        file_system.createNewFile(marker)
    return location
