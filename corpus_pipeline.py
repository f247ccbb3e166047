"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All stages except the last return the columns of the documents
table and drop any others. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.llm.decontamination import find_leaks
from corvane.llm.jobs import mix_by_default_weights
from corvane.llm.language_id import identify_languages, fit_language_profiles
from corvane.llm.resumable import run_resumably
from corvane.llm.simhash import drop_near_duplicates
from corvane.llm.substring_dedup import remove_duplicate_substrings
from corvane.llm.support.batches import limit_arrow_batch_size
from corvane.llm.tables import read_corpus_table
from corvane.operators.skew import ensure_min_partitions
from corvane.workspace import Stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a dominant language and fill null ``lang`` values with the prediction.

    Language profiles are fitted on the labelled documents, so the result is empty if there are
    none. Documents whose text is null or contains no letters are dropped.
    """
    docs = ensure_min_partitions(_select_document_columns(docs))
    predictions = identify_languages(docs, fit_language_profiles(docs))
    confident_docs = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(_select_document_columns(docs), shingle=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    deduplicated = remove_duplicate_substrings(
        _select_document_columns(docs), window=50
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    checked_docs = find_leaks(_select_document_columns(docs), benchmark_items)
    return checked_docs.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix: one row per document occurrence, with domain, epoch and order."""
    return mix_by_default_weights(_select_document_columns(docs))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet.

    Each result is deleted once the next one is written, so at most two are stored at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_result = None
    for name, stage in STAGES:
        result = Stored.result_of(spark, partial(stage, spark, docs, sf_dir), name)
        if previous_result:
            previous_result.release()
        docs, previous_result = result.frame, result
    return docs


def run_into(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but keep each stage's result under ``output_dir`` so a failed run can resume.

    Returns the path and text volume of each result; see `run_resumably`.
    """
    return run_resumably(spark, STAGES, sf_dir, output_dir)
