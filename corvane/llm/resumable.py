"""Run a pipeline of corpus stages that can resume after the Spark application fails.

Each stage attempt writes to its own directory and is complete only once Spark has written its
``_SUCCESS`` marker. Partial output is therefore never read, and nothing is overwritten.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.sources.tables import local_table, table_path
from corvane.workspace import cleaned_up, hadoop_path

# Takes the session, the current documents and the data directory; returns the remaining documents.
StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]

_REPORT_SCHEMA = (
    "step int, stage string, location string, reused boolean, n_rows long, n_bytes long"
)


def run_resumably(
    spark: SparkSession,
    stages: Sequence[tuple[str, StageFunction]],
    data_dir: str,
    output: str,
) -> DataFrame:
    """Apply named stages to the documents in ``data_dir``, skipping those completed under ``output``.

    Returns a report with one row for the input (step 0) and one per stage: the ``location`` of its
    Parquet table, whether it was ``reused``, its row count and its text size in UTF-8 bytes. Null
    texts count as zero bytes, and an empty table reports zeros.

    Results are keyed by the names of the stages that produced them, so renaming, adding or removing
    a stage recomputes everything downstream. Use a new ``output`` if the input or settings change.
    """
    location = table_path(data_dir, "documents")
    stage_dir = str(output).rstrip("/")
    docs = spark.read.parquet(location)
    report = [(0, "input", location, True, *_size(docs))]
    for step, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{stage_dir}/{name}"
        completed_attempt = _find_completed_attempt(spark, stage_dir)
        location = f"{stage_dir}/{completed_attempt or f'attempt-{uuid.uuid4().hex}'}"
        if not completed_attempt:
            with cleaned_up(spark):
                stage(spark, docs, data_dir).write.parquet(location)
        docs = spark.read.parquet(location)
        report.append((step, name, location, bool(completed_attempt), *_size(docs)))
    return local_table(spark, report, _REPORT_SCHEMA)


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    file_system, pattern = hadoop_path(spark, f"{stage_dir}/attempt-*/_SUCCESS")
    markers = file_system.globStatus(pattern) or ()
    return min(
        (marker.getPath().getParent().getName() for marker in markers), default=None
    )


def _size(docs: DataFrame) -> tuple[int, int]:
    return tuple(
        docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    )
