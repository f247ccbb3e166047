"""Postings, term statistics and the IDF-weighted vocabulary."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.functions.text import term_counts
from corvane.operators.skew import HotKeys, find_hot_keys, salted_join
from corvane.workspace import Stored

# Maps (number of documents, document frequency) to a term's IDF weight.
IdfFunction = Callable[[Column, Column], Column]

_COMMON_TERM_BYTES = 64


def plain_idf(n_docs: Column, df: Column) -> Column:
    """Return ``log10(N / df)``, which is 0 for a term that appears in every document."""
    return F.log10(n_docs / df)


def smooth_idf(n_docs: Column, df: Column) -> Column:
    """Return ``ln((1 + N) / (1 + df)) + 1``, which is positive for every term."""
    return F.ln((n_docs + 1) / (df + 1)) + 1


def corpus_size(docs: DataFrame, n_docs: int | None = None) -> Column:
    """Return N as a column: ``n_docs`` if given, else the document count, including empty ones."""
    return F.lit(n_docs) if n_docs else docs.agg(F.count("*")).scalar()


def build_postings(docs: DataFrame, terms: Column) -> DataFrame:
    """Build one row per document and distinct term, without a shuffle.

    The ``text`` column is replaced by ``term`` and ``tf``.
    """
    return (
        docs.withColumn("text", terms)
        .select("*", F.inline(term_counts("text")))
        .drop("text")
    )


def compute_term_stats(
    postings: DataFrame, n_docs: Column, idf_fn: IdfFunction
) -> DataFrame:
    """Aggregate postings by term into total count ``n``, document frequency ``df`` and ``idf``."""
    term_stats = postings.groupBy("term").agg(
        F.sum("tf").alias("n"), F.count("*").alias("df")
    )
    return term_stats.withColumn("idf", idf_fn(n_docs, F.col("df")))


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``term``, ``df`` and ``idf``, plus the hot terms that need salting in joins.

    The table grows with the corpus, so only its `common_terms` are ever explicitly broadcast.
    """

    terms: DataFrame
    hot: HotKeys
    n_postings: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        terms: Column,
        idf_fn: IdfFunction,
        n_docs: int | None = None,
    ) -> "Vocabulary":
        """Compute the document frequency and IDF of each term."""
        doc_terms = docs.select(F.explode(F.array_distinct(terms)).alias("term"))
        counts = doc_terms.groupBy("term").agg(F.count("*").alias("df"))
        return cls.store(
            counts.withColumn("idf", idf_fn(corpus_size(docs, n_docs), F.col("df")))
        )

    @classmethod
    def store(cls, terms: DataFrame) -> "Vocabulary":
        """Materialise a term table so it can be reused without recomputation."""
        table = Stored(terms, "vocabulary", peak=F.max("df"), postings=F.sum("df"))
        return cls._measured(table.frame, table["peak"], table["postings"])

    @classmethod
    def from_table(cls, terms: DataFrame) -> "Vocabulary":
        """Create a vocabulary from an already materialised term table."""
        return cls._measured(terms, *terms.agg(F.max("df"), F.sum("df")).first())

    @classmethod
    def _measured(
        cls, terms: DataFrame, max_df: int | None, n_postings: int | None
    ) -> "Vocabulary":
        return cls(
            terms, find_hot_keys(terms, ["term"], max_df, weight="df"), n_postings or 0
        )

    def common_terms(self) -> DataFrame:
        """Return short, frequent terms, with a ``df`` cutoff that keeps them broadcastable."""
        df_cutoff = self.n_postings / settings.broadcast_rows(self.terms.sparkSession)
        is_short = F.octet_length("term") <= _COMMON_TERM_BYTES
        return self.terms.filter((F.col("df") > max(df_cutoff, 1)) & is_short)

    def attach(self, postings: DataFrame) -> DataFrame:
        """Join term statistics onto postings, dropping out-of-vocabulary terms."""
        return salted_join(postings, self.terms, ["term"], self.hot)
