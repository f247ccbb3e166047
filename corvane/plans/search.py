"""Jobs that index and search plot summaries.

Every line of the summary file is a document, including empty and duplicate lines. Single-term
search and cosine search tokenise and weight terms differently; see `corvane.functions.text` and
`corvane.operators.search.vocabulary`.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions import text
from corvane.operators.ordering import score_desc, paginate, top_k_per_group
from corvane.operators.search import cosine, term_index, vocabulary
from corvane.operators.search.neighbours import nearest_neighbours
from corvane.operators.skew import ensure_min_partitions
from corvane.plans.movies import parse_catalogue, parse_summaries, with_titles
from corvane.sources.lines import (
    read_lines,
    read_numbered_lines,
    scanning_numbered_lines,
)
from corvane.sources.tables import (
    local_table,
    read_stop_words,
    read_table,
    table_path,
    write_table,
)
from corvane.workspace import new_temp_path

# 2 ** 14 registers give the distinct-count sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def documents(lines: DataFrame) -> DataFrame:
    """Parse summary file lines into (doc_id, movie_id, text) rows."""
    return parse_summaries(ensure_min_partitions(lines)).selectExpr(
        "line_id AS doc_id", "movie_id", "coalesce(summary, '') AS text"
    )


def search_by_term(
    spark: SparkSession,
    summaries: str,
    catalogue: str,
    queries: str,
    stop_words: Collection[str] | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top k movies by TF-IDF, with titles, for each single-term query in a file."""
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    term_queries = _term_queries(read_numbered_lines(spark, queries, "query_id"))
    with scanning_numbered_lines(spark, summaries, "line_id") as (lines, n_docs):
        hits = term_index.term_search(
            documents(lines), term_queries, stop_words, k, n_docs
        )
        return _format_search_results(
            spark, hits.withColumnRenamed("tfidf", "score"), catalogue
        )


def search_by_cosine(
    spark: SparkSession, summaries: str, catalogue: str, queries: str, k: int = 10
) -> DataFrame:
    """Return the k most similar summaries, with titles, for each multi-term query in a file."""
    phrase_queries = _phrase_queries(read_numbered_lines(spark, queries, "query_id"))
    with scanning_numbered_lines(spark, summaries, "line_id") as (lines, n_docs):
        hits = cosine.top_hits_per_query(
            cosine.cosine_scores(documents(lines), phrase_queries, n_docs), k
        )
        hits = hits.join(phrase_queries.withColumnRenamed("text", "query"), "query_id")
        return _format_search_results(spark, hits, catalogue)


def _term_queries(lines: DataFrame) -> DataFrame:
    return lines.filter(text.word_count("line") == 1).select(
        "query_id",
        F.col("line").alias("query"),
        F.lower(F.regexp_substr("line", F.lit(text.WORD_PATTERN))).alias("term"),
    )


def _phrase_queries(lines: DataFrame) -> DataFrame:
    return lines.filter(text.word_count("line") > 1).withColumnRenamed("line", "text")


def _format_search_results(
    spark: SparkSession, hits: DataFrame, catalogue: str
) -> DataFrame:
    hits_with_titles = with_titles(
        _rename_to_line_id(hits), parse_catalogue(read_lines(spark, catalogue))
    )
    results = hits_with_titles.select(
        "query_id", "rank", "query", "line_id", "movie_id", "title", "score"
    )
    return results.orderBy("query_id", "rank")


def _rename_to_line_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "line_id")


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(read_table(spark, data_dir, "plot_lines")).drop("movie_id")


def _search_input_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name)
        for name in ("plot_lines", "movie_lines", "search_lines")
    ]


def movie_term_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k movies by TF-IDF for each single-term query in ``data_dir``."""
    return search_by_term(
        spark, *_search_input_paths(data_dir), read_stop_words(spark, data_dir), k
    )


def movie_cosine_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k summaries by cosine similarity for each multi-term query in ``data_dir``."""
    return search_by_cosine(spark, *_search_input_paths(data_dir), k)


def term_spot_lookup(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("action",), k: int = 10
) -> DataFrame:
    """Search for the given terms without a query file and return each hit's TF-IDF breakdown."""
    query_terms = local_table(
        spark, sorted({(term.lower(),) for term in terms}), "term string"
    )
    stop_words = read_stop_words(spark, data_dir)
    return _select_tfidf_details(
        term_index.term_search(
            _read_corpus(spark, data_dir), query_terms, stop_words, k
        )
    )


def _select_tfidf_details(hits: DataFrame) -> DataFrame:
    return _rename_to_line_id(hits).select(
        "rank", "term", "line_id", "tf", "idf", "tfidf"
    )


def unanswered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries that return no results, with a reason for each."""
    lines = read_table(spark, data_dir, "search_lines")
    docs = _read_corpus(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)

    def find_matched_query_ids(query_terms: DataFrame, doc_terms: Column) -> DataFrame:
        matched_terms = docs.select(F.explode(doc_terms).alias("term")).join(
            query_terms, "term", "left_semi"
        )
        return query_terms.join(matched_terms.distinct(), "term").select("query_id")

    cosine_terms = text.cosine_terms("text")
    term_matches = find_matched_query_ids(
        _term_queries(lines), text.index_terms("text", stop_words)
    )
    cosine_matches = find_matched_query_ids(
        _phrase_queries(lines).withColumn("term", F.explode(cosine_terms)), cosine_terms
    )
    n_words = text.word_count("line")
    reason = (
        F.when(n_words == 0, "blank")
        .when(
            (n_words == 1) & (F.size(text.lowercase_words("line", stop_words)) == 0),
            "stop_word",
        )
        .when((n_words > 1) & (F.size(text.cosine_terms("line")) == 0), "no_terms")
        .otherwise("unknown_terms")
    )
    unmatched_queries = lines.join(
        term_matches.union(cosine_matches), "query_id", "left_anti"
    )
    return unmatched_queries.withColumn("reason", reason)


def search_lines_slice(
    spark: SparkSession, data_dir: str, offset: int = 5, limit: int = 5
) -> DataFrame:
    """Return one page of the query file, in file order."""
    return paginate(
        read_table(spark, data_dir, "search_lines"), ["query_id"], offset, limit
    )


def summary_token_strings(
    spark: SparkSession,
    data_dir: str,
    clean: Callable[[Column], Column] = text.clean_summary,
    join: Callable[[Column], Column] = text.join_tokens,
) -> DataFrame:
    """Clean each summary, tokenise it and join its terms into one string.

    ``clean`` and ``join`` accept custom column functions or plain Python functions
    wrapped with `corvane.functions.custom.make_arrow_udf`.
    """
    cleaned = _rename_to_line_id(_read_corpus(spark, data_dir)).withColumn(
        "text", clean(F.col("text"))
    )
    terms = text.index_terms("text", read_stop_words(spark, data_dir))
    tokenised = cleaned.select("line_id", terms.alias("terms"))
    return tokenised.select(
        "line_id",
        join(F.col("terms")).alias("tokens"),
        F.size("terms").cast("long").alias("n_tokens"),
    )


def summary_term_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index: one row per term occurrence, numbered within its summary."""
    terms = text.index_terms("text", read_stop_words(spark, data_dir))
    positions = _read_corpus(spark, data_dir).select(
        "doc_id", F.posexplode(terms).alias("pos", "term")
    )
    return _rename_to_line_id(positions).withColumn("pos", F.col("pos").cast("long"))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count, document frequency and IDF of each vocabulary term."""
    docs = _read_corpus(spark, data_dir)
    postings = vocabulary.build_postings(
        docs, text.index_terms("text", read_stop_words(spark, data_dir))
    )
    return vocabulary.compute_term_stats(
        postings, vocabulary.corpus_size(docs), vocabulary.plain_idf
    )


def tfidf_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inverted TF-IDF index for `search_stored_index`, with each file sorted by term."""
    index = term_index.build_index(
        _read_corpus(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return write_table(_rename_to_line_id(index).sortWithinPartitions("term"), output)


def search_stored_index(
    spark: SparkSession, index: str, terms: Sequence[str], k: int = 10
) -> DataFrame:
    """Look up terms in a stored TF-IDF index, pushing the term filter down to the Parquet scan."""
    postings = spark.read.parquet(index).filter(
        F.col("term").isin([term.lower() for term in terms])
    )
    return _select_tfidf_details(
        term_index.top_k_per_term(postings.withColumnRenamed("line_id", "doc_id"), k)
    )


def summary_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k terms by TF-IDF for each summary."""
    index = term_index.build_index(
        _read_corpus(spark, data_dir), read_stop_words(spark, data_dir)
    )
    keywords = top_k_per_group(index, ["doc_id"], [score_desc("tfidf"), "term"], k)
    return _rename_to_line_id(keywords).select("line_id", "rank", "term", "tfidf")


def tfidf_unit_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary and a unit-length TF-IDF vector per summary for later queries."""
    index = cosine.CosineIndex.build(
        _read_corpus(spark, data_dir), output or new_temp_path(spark, "index")
    )
    return _rename_to_line_id(index.vectors)


def query_unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unit-length TF-IDF vectors for multi-term queries using the summaries' vocabulary."""
    phrase_queries = _phrase_queries(read_table(spark, data_dir, "search_lines"))
    return cosine.unit_vectors(
        phrase_queries, "query_id", cosine.fit_vocabulary(_read_corpus(spark, data_dir))
    )


def query_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every multi-term query against every summary that shares a term with it."""
    phrase_queries = _phrase_queries(read_table(spark, data_dir, "search_lines"))
    return _rename_to_line_id(
        cosine.cosine_scores(_read_corpus(spark, data_dir), phrase_queries)
    )


def similar_movies_approx(
    spark: SparkSession, data_dir: str, k: int = 10, min_score: float = 0.5
) -> DataFrame:
    """Find each summary's nearest neighbours, such as duplicates and remakes, excluding itself.

    Scores are exact, and there are no false negatives.
    """
    neighbours = nearest_neighbours(_read_corpus(spark, data_dir), k, min_score)
    return _rename_to_line_id(neighbours).withColumnRenamed(
        "neighbour_id", "neighbour_line_id"
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size for both tokenisers in a single scan, before indexing.

    The token counts are exact, and the estimates have a standard error of 0.8%.
    """
    token_cols = {
        "index": text.index_terms("text", read_stop_words(spark, data_dir)),
        "cosine": text.cosine_terms("text"),
    }
    # Append an empty document so both tokenisers get an output row even if the corpus is empty.
    texts = _read_corpus(spark, data_dir).select("text").union(spark.sql("SELECT ''"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("term", _SKETCH_BITS))
    return (
        texts.withColumns(token_cols)
        .unpivot([], list(token_cols), "rule", "terms")
        .select("rule", F.explode_outer("terms").alias("term"))
        .groupBy("rule")
        .agg(F.count("term").alias("n_tokens"), estimate.alias("n_terms_estimate"))
    )
