"""Incremental TF-IDF indexing of movie summaries, and search over a stream of queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.text import index_terms, term_counts
from corvane.operators.ordering import latest_per_key
from corvane.operators.search.cosine import CosineIndex, top_hits_per_query
from corvane.operators.search.term_index import score_postings
from corvane.operators.search.vocabulary import (
    Vocabulary,
    plain_idf,
    compute_term_stats,
)
from corvane.plans.movies import parse_summaries
from corvane.plans.search import documents
from corvane.sources.tables import read_stop_words, read_table, stream_table
from corvane.streaming.runner import Target
from corvane.streaming.sinks import BatchTable, stream_to_table, get_or_create_artifact
from corvane.workspace import Stored


def stream_index_upsert(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Upsert summaries into a TF-IDF index, keeping the one with the highest line id per movie."""
    target = target or Target.fresh(spark)
    terms = index_terms("summary", read_stop_words(spark, data_dir))

    def count_terms(summaries: DataFrame) -> DataFrame:
        tokenised = _deduplicate_summaries(summaries).withColumn("tokens", terms)
        return tokenised.select(
            "movie_id", "line_id", term_counts("tokens").alias("terms")
        )

    summaries = parse_summaries(stream_table(spark, data_dir, "plot_lines"))
    valid_summaries = summaries.filter(
        (F.col("movie_id") != "") & F.col("summary").isNotNull()
    )
    stream_to_table(
        valid_summaries, _movie_terms_table(target.output), target, count_terms
    )
    return read_current_index(spark, target.output)


def read_current_index(spark: SparkSession, index: str) -> DataFrame:
    """Read the index maintained by `stream_index_upsert` as (movie_id, term, tf, idf, tfidf).

    Only term counts are stored, one row per movie, so an upsert replaces all of a movie's terms
    atomically. Weights are computed at read time because every new movie changes all of them.
    """
    movies = Stored(_movie_terms_table(index).read(spark), "movies")
    counts = movies.frame.select("movie_id", F.inline("terms"))
    vocabulary = Vocabulary.store(
        compute_term_stats(counts, F.lit(movies.rows), plain_idf)
    )
    return score_postings(counts, vocabulary)


def _movie_terms_table(location: str) -> BatchTable:
    schema = (
        "movie_id string, line_id long, terms array<struct<term: string, tf: long>>"
    )
    return BatchTable(location, schema, _deduplicate_summaries)


def _deduplicate_summaries(summaries: DataFrame) -> DataFrame:
    return latest_per_key(summaries, ["movie_id"], "line_id")


def stream_search_answers(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    index: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Run each incoming query once against a saved vector ``index``, ranking by cosine similarity.

    By default, the index is built from the summaries in ``data_dir`` before the first run.
    """
    target = target or Target.fresh(spark)

    def build_index(location: str) -> None:
        CosineIndex.build(
            documents(read_table(spark, data_dir, "plot_lines")), location
        )

    cosine_index = CosineIndex.load(
        spark, index or get_or_create_artifact(spark, target, "index", build_index)
    )

    def search_batch(queries: DataFrame) -> DataFrame:
        hits = top_hits_per_query(
            cosine_index.scores(queries.withColumnRenamed("line", "text")), k
        )
        return hits.selectExpr("query_id", "rank", "doc_id AS line_id", "score")

    results_table = BatchTable(
        target.output, "query_id long, rank long, line_id long, score double"
    )
    return stream_to_table(
        stream_table(spark, data_dir, "search_lines"),
        results_table,
        target,
        search_batch,
    )
