"""L2-normalised TF-IDF vectors in long format, and cosine similarity search over them.

Documents are rows with ``doc_id`` and ``text``; queries are rows with ``query_id`` and ``text``.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvane.functions.text import cosine_terms
from corvane.operators.ordering import score_desc, top_k_per_group
from corvane.operators.search.vocabulary import Vocabulary, build_postings, smooth_idf
from corvane.operators.skew import salted_join
from corvane.sources.tables import write_table
from corvane.workspace import Stored


def fit_vocabulary(docs: DataFrame, n_docs: int | None = None) -> Vocabulary:
    """Fit a vocabulary with smoothed IDF on all document terms, including stop words."""
    return Vocabulary.fit(docs, cosine_terms("text"), smooth_idf, n_docs)


def unit_vectors(texts: DataFrame, id_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Return (id_col, term, weight) rows, L2-normalised after dropping out-of-vocabulary terms."""
    postings = build_postings(texts.select(id_col, "text"), cosine_terms("text"))
    return _l2_normalise(vocabulary.attach(postings), [id_col], F.lit(0.0))


def cosine_scores(
    docs: DataFrame, queries: DataFrame, n_docs: int | None = None
) -> DataFrame:
    """Compute the cosine similarity of each query-document pair that shares a term.

    Returns ``query_id``, all document columns except ``text``, and ``score``.

    Nearly all postings belong to common terms that appear in no query. These only contribute to
    the document's norm, so they are aggregated map-side and never shuffled.
    """
    doc_cols = docs.drop("text").columns
    vocabulary = fit_vocabulary(docs, n_docs)
    query_vectors = _query_vectors(queries, vocabulary)
    non_query_terms = (
        vocabulary.common_terms()
        .select("term", "idf")
        .join(query_vectors, "term", "left_anti")
    )
    per_document = (
        build_postings(docs, cosine_terms("text"))
        .join(F.broadcast(non_query_terms), "term", "left")
        .selectExpr(
            "*", "tf * idf AS weight", "if(idf IS NULL, (term, tf), NULL) AS posting"
        )
        .groupBy(*doc_cols)
        .agg(
            F.expr("sum(weight * weight) AS summed"),
            F.collect_list("posting").alias("others"),
        )
    )
    postings = vocabulary.attach(
        per_document.select(*doc_cols, "summed", F.inline("others"))
    )
    doc_vectors = _l2_normalise(postings, doc_cols, F.coalesce("summed", F.lit(0.0)))
    return _dot_products(doc_vectors, query_vectors, vocabulary)


def top_hits_per_query(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hits per query with ``rank``, breaking ties by lowest ``doc_id``."""
    return top_k_per_group(scores, ["query_id"], [score_desc("score"), "doc_id"], k)


@dataclass(frozen=True)
class CosineIndex:
    """A persisted vocabulary and document vectors (doc_id, term, weight)."""

    vocabulary: Vocabulary
    vectors: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, location: str) -> "CosineIndex":
        """Build the index and write both tables to ``location``, overwriting existing ones."""
        vocabulary = fit_vocabulary(docs)
        terms = write_table(vocabulary.terms, f"{location}/vocabulary")
        vectors = write_table(
            unit_vectors(docs, "doc_id", vocabulary), f"{location}/vectors"
        )
        return cls(replace(vocabulary, terms=terms), vectors)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CosineIndex":
        """Load an existing index from ``location``."""
        vocabulary = Vocabulary.from_table(spark.read.parquet(f"{location}/vocabulary"))
        return cls(vocabulary, spark.read.parquet(f"{location}/vectors"))

    def scores(self, queries: DataFrame) -> DataFrame:
        """Score queries like `cosine_scores`, without rescanning the documents."""
        query_vectors = _query_vectors(queries, self.vocabulary)
        return _dot_products(self.vectors, query_vectors, self.vocabulary)


def _l2_normalise(
    postings: DataFrame, keys: list[str], extra_sum_squares: Column
) -> DataFrame:
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*keys)) + extra_sum_squares
    )
    return postings.select(*keys, "term", (weight / norm).alias("weight"))


def _query_vectors(queries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vectors = unit_vectors(queries, "query_id", vocabulary)
    return Stored(vectors.withColumnRenamed("weight", "query_weight"), "queries").frame


def _dot_products(
    vectors: DataFrame, query_vectors: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    return (
        salted_join(vectors, query_vectors, ["term"], vocabulary.hot)
        .groupBy("query_id", *vectors.drop("term", "weight").columns)
        .agg(F.least(F.expr("sum(weight * query_weight)"), F.lit(1.0)).alias("score"))
    )
