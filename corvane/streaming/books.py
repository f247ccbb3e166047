"""Streaming job that incrementally updates entity counts as books arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators.books.entities import count_mentions, mentions
from corvane.sources.tables import stream_table
from corvane.streaming.runner import Target
from corvane.streaming.sinks import BatchTable, stream_to_table


def entity_counts_table(location: str) -> BatchTable:
    """Return the output table of `stream_entity_counts`, safe to read while the stream runs."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("entity").agg(
            *[F.sum(name).alias(name) for name in ("n", "n_books")]
        )

    return BatchTable(location, "entity string, n long, n_books long", merge_counts)


def stream_entity_counts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain corpus-wide mention and book counts per entity.

    Each book must arrive complete and exactly once, so that per-batch counts are additive. Each
    micro-batch reads all available files, because a book may span several.
    """
    target = target or Target.fresh(spark)
    books = stream_table(spark, data_dir, "book_lines", bytes_per_batch=None)
    table = entity_counts_table(target.output)
    return stream_to_table(
        books, table, target, lambda lines: count_mentions(mentions(lines))
    )
