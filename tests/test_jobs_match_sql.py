"""Compare every batch job that can be expressed in SQL with its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from corvane.plans import (
    books,
    books_sql,
    movies,
    movies_sql,
    prices,
    prices_sql,
    ratings,
    ratings_sql,
    routes,
    routes_sql,
    search,
    search_sql,
    tweets,
    tweets_sql,
)
from tests.support import (
    LOW_LIMIT_CONF,
    assert_same_rows,
    configured,
    get_physical_plan,
    run_sql,
)

REFERENCE_SQL_BY_JOB = {
    books.book_texts: books_sql.BOOK_TEXTS,
    books.book_sentence_tokens: books_sql.BOOK_SENTENCE_TOKENS,
    books.book_entity_mentions: books_sql.BOOK_ENTITY_MENTIONS,
    books.top_entities_per_book: books_sql.TOP_ENTITIES_PER_BOOK,
    books.entity_pair_counts: books_sql.ENTITY_PAIR_COUNTS,
    books.entity_model_scores: books_sql.ENTITY_MODEL_SCORES,
    movies.plot_summaries_load: movies_sql.NUMBERED_SUMMARIES,
    movies.movie_summaries_titled: movies_sql.MOVIE_SUMMARIES_TITLED,
    movies.movie_id_audit: movies_sql.MOVIE_ID_AUDIT,
    search.movie_term_search: search_sql.MOVIE_TERM_SEARCH,
    search.movie_cosine_search: search_sql.MOVIE_COSINE_SEARCH,
    search.term_spot_lookup: search_sql.TERM_SPOT_LOOKUP,
    search.unanswered_queries: search_sql.UNANSWERED_QUERIES,
    search.search_lines_slice: search_sql.SEARCH_LINES_SLICE,
    search.summary_token_strings: search_sql.SUMMARY_TOKEN_STRINGS,
    search.summary_term_positions: search_sql.SUMMARY_TERM_POSITIONS,
    search.term_statistics: search_sql.TERM_STATISTICS,
    search.tfidf_index: search_sql.TFIDF_INDEX,
    search.summary_keywords: search_sql.SUMMARY_KEYWORDS,
    search.tfidf_unit_vectors: search_sql.TFIDF_UNIT_VECTORS,
    search.query_unit_vectors: search_sql.QUERY_UNIT_VECTORS,
    search.query_document_scores: search_sql.QUERY_DOCUMENT_SCORES,
    routes.airport_vertices: routes_sql.AIRPORT_VERTICES,
    routes.route_edge_weights: routes_sql.ROUTE_EDGE_WEIGHTS,
    routes.route_endpoint_audit: routes_sql.ROUTE_ENDPOINT_AUDIT,
    routes.airport_degrees: routes_sql.AIRPORT_DEGREES,
    routes.city_degree_leaders: routes_sql.CITY_DEGREE_LEADERS,
    routes.carrier_top_airports: routes_sql.CARRIER_TOP_AIRPORTS,
    routes.airport_pagerank: routes_sql.AIRPORT_PAGERANK,
    routes.yearly_pagerank_leaders: routes_sql.YEARLY_PAGERANK_LEADERS,
    routes.airport_strong_components: routes_sql.AIRPORT_STRONG_COMPONENTS,
    routes.strong_component_summary: routes_sql.STRONG_COMPONENT_SUMMARY,
    routes.airport_triangles: routes_sql.AIRPORT_TRIANGLES,
    tweets.sentiment_label_index: tweets_sql.SENTIMENT_LABEL_INDEX,
    tweets.airline_sentiment_profile: tweets_sql.AIRLINE_SENTIMENT_PROFILE,
    tweets.sentiment_term_gains: tweets_sql.SENTIMENT_TERM_GAINS,
    tweets.tweet_entity_sentiment: tweets_sql.TWEET_ENTITY_SENTIMENT,
    ratings.rating_confusion_counts: ratings_sql.RATING_CONFUSION_COUNTS,
    ratings.rating_confusion_export: ratings_sql.RATING_CONFUSION_EXPORT,
    ratings.rating_class_scores: ratings_sql.RATING_CLASS_SCORES,
    ratings.rating_overall_scores: ratings_sql.RATING_OVERALL_SCORES,
    prices.bar_trend_sql: prices_sql.BACKFILLED_TRENDS,
    prices.labelled_bars_reload: prices_sql.LABELLED_BARS,
    prices.price_bars_quarantine: prices_sql.REJECTED_BARS,
    prices.ticker_trend_profile: prices_sql.TICKER_TREND_PROFILE,
    prices.trend_split_gains: prices_sql.TREND_SPLIT_GAINS,
    prices.trend_best_split: prices_sql.TREND_BEST_SPLIT,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(spark, request):
    """Yield the sample data directory, then the edge-case one with every key treated as a hot key."""
    with configured(spark, LOW_LIMIT_CONF if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    """Map each job to a future of its physical plans (Parquet writes and final query) and rows.

    The jobs run concurrently because they spend most of their time waiting on small stages.
    """
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.get().append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(job):
        plans.set([])
        result_df = job(spark, data_dir)
        return (
            "\n".join([*plans.get(), get_physical_plan(result_df)]),
            result_df.toArrow(),
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {job: pool.submit(run_job, job) for job in REFERENCE_SQL_BY_JOB}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_and_avoids_expensive_operators(runs, data_dir, job):
    plan, rows = runs[job].result()
    assert_same_rows(rows, run_sql(REFERENCE_SQL_BY_JOB[job], data_dir))
    for expensive_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert expensive_operator not in plan
