"""Batch jobs for a book corpus: text assembly, tokenisation and named entity recognition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators.books import entities, recognisers
from corvane.operators.books.known_names import find_known_name_mentions
from corvane.operators.books.passages import assemble_book_texts
from corvane.operators.books.sentences import tokenise_sentences
from corvane.operators.ordering import add_row_numbers, top_k_per_group
from corvane.operators.skew import ensure_min_partitions
from corvane.sources.lines import scan_books
from corvane.sources.tables import has_table, read_table, write_table
from corvane.workspace import Stored

ModelLoader = Callable[[], recognisers.Recogniser]

RECOUNT = "SELECT entity, count(entity) AS n FROM {found} GROUP BY entity"


def count_book_entities(
    spark: SparkSession,
    books: str,
    model: str | None = None,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Count entity mentions under the ``books`` path, most frequent first: (entity, n, rank).

    Mentions are detected by capitalisation, by the tagger whose weights are stored at ``model``,
    or by the recogniser that ``load_model`` returns. The counts are reconciled against a separate
    SQL aggregation, and the job fails on a mismatch.
    """
    lines = scan_books(spark, books)
    if entity_model := _resolve_model(spark, model, load_model):
        mentions = Stored(
            recognisers.recognise_mentions(lines, entity_model), "mentions"
        ).frame
    else:
        mentions = entities.mentions(lines)
    counts = Stored(
        mentions.groupBy("entity").agg(F.count("*").alias("n")),
        "counts",
        sum=_checksum(),
    )
    if spark.sql(RECOUNT, found=mentions).agg(_checksum()).first()[0] != counts["sum"]:
        raise RuntimeError("The DataFrame and SQL counts of the mentions differ")
    return _rank_by_count(counts.frame)


def _checksum() -> Column:
    """Build a checksum over all (entity, n) rows, to compare two tables without a join."""
    return F.bit_xor(F.xxhash64("entity", "n"))


def _rank_by_count(counts: DataFrame) -> DataFrame:
    return add_row_numbers(counts, [F.desc("n"), "entity"], "rank").orderBy("rank")


def _resolve_model(
    spark: SparkSession, model: str | None, load_model: ModelLoader | None
) -> recognisers.EntityModel | None:
    if model and load_model:
        raise ValueError("Give either the location of a model or a loader, not both")
    if model:
        return recognisers.linear_tagger(spark.read.parquet(model))
    return recognisers.python_model(load_model) if load_model else None


def _fit_default_model(spark: SparkSession, data_dir: str) -> recognisers.EntityModel:
    if has_table(spark, data_dir, "entity_model"):
        return recognisers.linear_tagger(read_table(spark, data_dir, "entity_model"))
    lines = ensure_min_partitions(read_table(spark, data_dir, "book_lines"))
    return recognisers.linear_tagger(
        write_table(recognisers.fit_name_lexicon(lines), None)
    )


def book_entity_counts_pretrained(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader | None = None,
    model: str | None = None,
) -> DataFrame:
    """Count the mentions detected by a trained model, most frequent first: (entity, n, rank).

    Uses the recogniser that ``load_model`` returns or the tagger weights stored at ``model``.
    Defaults to the entity_model table in ``data_dir``, falling back to a lexicon fitted on the
    books.
    """
    entity_model = _resolve_model(spark, model, load_model) or _fit_default_model(
        spark, data_dir
    )
    mentions = recognisers.recognise_mentions(
        read_table(spark, data_dir, "book_lines"), entity_model
    )
    return _rank_by_count(
        Stored(mentions.groupBy("entity").agg(F.count("*").alias("n")), "counts").frame
    )


def entity_model_scores(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader | None = None,
    model: str | None = None,
    floor: float = 0.8,
) -> DataFrame:
    """Evaluate an entity model on labelled passages and flag whether its F1 is at least ``floor``.

    The model is resolved as in `book_entity_counts_pretrained` and is not trained on the labels.
    """
    entity_model = _resolve_model(spark, model, load_model) or _fit_default_model(
        spark, data_dir
    )
    labelled = ensure_min_partitions(
        read_table(spark, data_dir, "labelled_passages").dropna()
    )
    scores = recognisers.evaluate_entity_model(labelled, entity_model)
    return scores.withColumn("meets_floor", F.col("f1") >= floor)


def book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each book's lines into one text, for tools that need the full document."""
    return assemble_book_texts(read_table(spark, data_dir, "book_lines"))


def book_sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token with its sentence number and its position in that sentence."""
    return tokenise_sentences(read_table(spark, data_dir, "book_lines"))


def book_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every entity mention with its sequence number in the book and its starting line."""
    return entities.locate_mentions(read_table(spark, data_dir, "book_lines"))


def known_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of known names, including single-word names and unusual spellings."""
    lines, names = (
        read_table(spark, data_dir, table) for table in ("book_lines", "known_names")
    )
    return entities.count_mentions(find_known_name_mentions(lines, names))


def top_entities_per_book(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each book's ``k`` most mentioned entities, such as main characters and places."""
    mentions = entities.mentions(read_table(spark, data_dir, "book_lines"))
    counts = mentions.groupBy("book_id", "entity").agg(F.count("*").alias("n"))
    top_entities = top_k_per_group(counts, ["book_id"], [F.desc("n"), "entity"], k)
    return top_entities.select("book_id", "rank", "entity", "n")


def entity_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted co-occurrence graph of entities mentioned in the same sentence."""
    return entities.count_co_mentions(read_table(spark, data_dir, "book_lines"))


def frequent_entities_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate counts for the most frequent entities (heavy hitters) without counting every entity.

    Every entity with at least ``min_share`` of all mentions is included, with an error below a
    quarter of that share.
    """
    mentions = entities.mentions(read_table(spark, data_dir, "book_lines"))
    return entities.frequent_entities(mentions, min_share)
