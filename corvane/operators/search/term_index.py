"""Inverted index for single-term search, scored by ``tf * log10(N / df)``.

Documents are rows with ``doc_id`` and ``text``; any other columns are passed through.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.functions.text import index_terms
from corvane.operators.ordering import score_desc, top_k_per_group
from corvane.operators.search.vocabulary import (
    Vocabulary,
    corpus_size,
    plain_idf,
    build_postings,
    compute_term_stats,
)
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.workspace import Stored


def build_index(
    docs: DataFrame, stop_words: Collection[str], n_docs: int | None = None
) -> DataFrame:
    """Build an index with ``tf``, ``idf`` and ``tfidf``, one row per document and term."""
    terms = index_terms("text", stop_words)
    return score_postings(
        build_postings(docs, terms), Vocabulary.fit(docs, terms, plain_idf, n_docs)
    )


def score_postings(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``idf`` and ``tfidf`` to postings."""
    return vocabulary.attach(postings).select(*postings.columns, "idf", _tfidf())


def _tfidf() -> Column:
    return (F.col("tf") * F.col("idf")).alias("tfidf")


def top_k_per_term(index: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows per term with ``rank``, breaking ties by lowest ``doc_id``."""
    return top_k_per_group(index, ["term"], [score_desc("tfidf"), "doc_id"], k)


def term_search(
    docs: DataFrame,
    queries: DataFrame,
    stop_words: Collection[str],
    k: int = 10,
    n_docs: int | None = None,
) -> DataFrame:
    """Return the top ``k`` index rows for each query's ``term``, without a prebuilt index.

    A single scan counts only the query terms. Each is ranked once, even if several queries use it.
    """
    valid_queries = queries.filter(F.size(index_terms("term", stop_words)) > 0)
    occurrences = docs.withColumn("term", F.explode(index_terms("text", ()))).drop(
        "text"
    )
    postings = (
        occurrences.join(valid_queries, "term", "left_semi")
        .groupBy(*occurrences.columns)
        .agg(F.count("*").alias("tf"))
    )
    hits = Stored(postings, "hits")
    term_stats = compute_term_stats(hits.frame, corpus_size(docs, n_docs), plain_idf)
    hot_keys = find_hot_keys(hits.frame, ["term"], at_most=hits.rows)
    index = salted_join(hits.frame, term_stats, ["term"], hot_keys)
    return top_k_per_term(index.select(*postings.columns, "idf", _tfidf()), k).join(
        queries, "term"
    )
