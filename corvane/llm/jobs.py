"""Jobs that run each corpus operator on the tables in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.llm.backoff_automaton import score_texts
from corvane.llm.decontamination import MatchConfig, find_leaks
from corvane.llm.embedding_dedup import SimilaritySearchConfig, find_duplicate_vectors
from corvane.llm.html import extract_text
from corvane.llm.language_id import identify_languages, fit_language_profiles
from corvane.llm.mixing import mix_sources, weights_by
from corvane.llm.quality import classify_quality, fit_trusted_model
from corvane.llm.simhash import find_near_duplicates
from corvane.llm.substring_dedup import remove_duplicate_substrings
from corvane.llm.support.batches import limit_arrow_batch_size
from corvane.llm.tables import read_corpus_table
from corvane.llm.token_counts import count_tokens
from corvane.operators.skew import ensure_min_partitions

TOKENIZER_FILE = "piece_bpe_32k.model"

# Default training mix: the sources in each curated domain, and the weights at each level.
# All other sources are web text. Sources within a domain and language are weighted equally.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.25, "news": 0.15, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context ``limit``.

    The SentencePiece model defaults to the one in the TOKENIZER_DIR directory.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(_read_documents(spark, data_dir), model_file)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity, and flag one per cluster to keep."""
    return find_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        SimilaritySearchConfig(threshold),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, max_edit_rate: float = 0.15
) -> DataFrame:
    """List the benchmark items found in each document by exact or fuzzy match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), benchmark_df, MatchConfig(max_edit_rate)
    )
    return leaks_df.selectExpr(
        "doc_id", "contaminated", "leaks.item_id AS item_ids", "leaks.edits AS edits"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 80% of them, and a unigram baseline."""
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(1, 5))
    return score_texts(docs_df, trains=~F.col("held_out"))


def training_mix(
    spark: SparkSession, data_dir: str, total_tokens: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample a training mix by domain, language and source. Defaults to the size of the corpus."""
    return mix_by_default_weights(
        read_corpus_table(spark, data_dir, "documents"), total_tokens, seed
    )


def mix_by_default_weights(
    docs_df: DataFrame, total_tokens: int | None = None, seed: int = 0
) -> DataFrame:
    """Derive each document's ``domain`` from its source, and sample using the default weights."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    level_weights = {
        "domain": weights_by("domain", DOMAIN_WEIGHTS),
        "lang": weights_by("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": F.lit(1.0),
    }
    with_domain_df = docs_df.withColumn(
        "domain", F.coalesce(*domain_cases, F.lit("web"))
    )
    return mix_sources(with_domain_df, level_weights, total_tokens, seed=seed)


def document_quality(
    spark: SparkSession,
    data_dir: str,
    quantile: float = 0.9,
    max_trusted: int | None = None,
) -> DataFrame:
    """Keep each language's lowest-perplexity documents under a model trained on trusted text.

    The model is trained on all documents labelled as high quality and not labelled as toxic. Set
    ``max_trusted`` to cap their number for a trial run.
    """
    docs_df = _read_documents(spark, data_dir, "lang")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    trusted_df = labels_df.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return classify_quality(
        docs_df, fit_trusted_model(docs_df, trusted_df, max_trusted), quantile
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on 75% of the documents, and identify every document's language."""
    docs_df = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    profiles = fit_language_profiles(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df.drop("lang"), profiles).drop("text")


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = find_near_duplicates(_read_documents(spark, data_dir), shingle, radius)
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text, preserving the layout."""
    return extract_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    ).drop("html")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(_read_documents(spark, data_dir), window)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return ensure_min_partitions(docs_df.select("doc_id", "text", *columns))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the id's CRC32, reproducible in any engine. Null ids have no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
