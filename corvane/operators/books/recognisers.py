"""Apply named entity recognition models to texts and evaluate them against labelled mentions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvane.functions.information import total
from corvane.functions.text import extract_matches
from corvane.operators.books.passages import (
    WORD_SEPARATOR,
    SENTENCE_END,
    passages,
    to_plain_text,
)
from corvane.operators.skew import broadcast_if_small

# A recogniser takes a batch of texts and returns the mentions in each.
Recogniser = Callable[[Sequence[str]], Iterable[Iterable[str]]]
# A model takes rows with a unique key and ``text``, and returns the key and ``entity`` per mention.
EntityModel = Callable[[DataFrame], DataFrame]

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|[\p{P}\p{S}]"
_CONTEXT_COLUMNS = ("prev", "word", "next")
_WEIGHT_COLUMNS = ("o_weight", "b_weight", "i_weight")


def recognise_mentions(lines: DataFrame, model: EntityModel) -> DataFrame:
    """Return (book_id, entity) for every mention predicted by ``model``.

    The model receives whole sentences. Only sentences longer than a block are split, preferably at
    a word separator between two lowercase letters.
    """
    split_patterns = [
        SENTENCE_END,
        rf"\p{{Ll}}{WORD_SEPARATOR}(?=\p{{Ll}})",
        WORD_SEPARATOR,
    ]
    texts = passages(
        lines, split_patterns, [to_plain_text("text").alias("text")]
    ).filter(F.col("text") != "")
    return model(texts).select("book_id", "entity")


def python_model(load_model: Callable[[], Recogniser]) -> EntityModel:
    """Wrap a custom Python recogniser as an `EntityModel`.

    ``load_model`` runs once per task, so it can afford to load large files.
    """

    @F.arrow_udf("array<string>")
    def recognise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array(map(list, model(texts.to_pylist())), pa.list_(pa.string()))

    return lambda texts: texts.withColumn("entity", F.explode(recognise("text"))).drop(
        "text"
    )


def linear_tagger(weights: DataFrame) -> EntityModel:
    """Build a linear BIO tagger from a (feature, o_weight, b_weight, i_weight) table of any size.

    The features are ``prev=``, ``word=`` and ``next=`` followed by the corresponding token, and
    ``shape=`` followed by X (capitalised) or x for each of the three. Each token gets the tag with
    the highest total weight. Ties are broken in the order outside, beginning, inside.
    """
    lookup = broadcast_if_small(
        weights.select("feature", F.struct(*_WEIGHT_COLUMNS)), weights.count()
    )
    shape = [
        F.when(F.col(name).rlike(r"\A\p{Lu}"), "X").otherwise("x")
        for name in _CONTEXT_COLUMNS
    ]
    features = {name: F.col(name) for name in _CONTEXT_COLUMNS} | {
        "shape": F.concat(*shape)
    }

    def predict(texts: DataFrame) -> DataFrame:
        key_cols = texts.drop("text").columns
        tokens = _tokens_in_context(texts)
        for name, value in features.items():
            join_condition = F.col("feature") == F.concat(F.lit(f"{name}="), value)
            feature_weights = lookup.toDF("feature", f"by_{name}")
            tokens = tokens.join(feature_weights, join_condition, "left").drop(
                "feature"
            )
        o_score, b_score, i_score = (
            total(
                F.zeroifnull(f"by_{name}.{weight_col}").cast("long")
                for name in features
            )
            for weight_col in _WEIGHT_COLUMNS
        )
        entity_tokens = tokens.filter(F.greatest(b_score, i_score) > o_score)
        return _merge_entity_spans(
            entity_tokens.withColumn("begins", b_score >= i_score), key_cols
        )

    return predict


def _tokens_in_context(texts: DataFrame) -> DataFrame:
    """Return one row per token with the key columns, ``pos``, preceding ``gap`` and context."""
    padding = F.array(F.lit(""))
    tokenised = texts.withColumn("word", extract_matches("text", _TOKEN_PATTERN))
    zipped = F.arrays_zip(
        F.split("text", _TOKEN_PATTERN).alias("gap"),
        F.concat(padding, "word").alias("prev"),
        "word",
        F.slice(F.concat("word", padding), 2, F.size("word")).alias("next"),
    )
    key_cols = texts.drop("text").columns
    tokens = tokenised.select(*key_cols, F.posexplode(zipped)).select(
        *key_cols, "pos", "col.*"
    )
    return tokens.filter(F.col("word").isNotNull())


def _merge_entity_spans(entity_tokens: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Concatenate the tokens of each span into an ``entity``, preserving the text between them."""
    window = Window.partitionBy(*key_cols).orderBy("pos")
    is_span_start = F.col("begins") | (
        F.lag("pos", default=-2).over(window) != F.col("pos") - 1
    )
    part = F.when(F.col("opens"), F.col("word")).otherwise(F.concat("gap", "word"))
    parts = F.sort_array(F.collect_list(F.struct("pos", part.alias("part"))))
    return (
        entity_tokens.withColumn("opens", is_span_start)
        .withColumn("mention_no", F.count_if("opens").over(window))
        .groupBy(*key_cols, "mention_no")
        .agg(F.array_join(parts["part"], "").alias("entity"))
        .drop("mention_no")
    )


def fit_name_lexicon(lines: DataFrame) -> DataFrame:
    """Learn unsupervised `linear_tagger` weights that tag consecutive name words as a mention.

    Sentence-initial capitalisation is uninformative, so a word counts as a name if it appears
    capitalised mid-sentence more often than it appears in lowercase anywhere.
    """
    evidence_pattern = (
        r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}++(?!\p{L})|(?<!\p{L})\p{Ll}++(?!\p{L})"
    )
    form_counts = (
        lines.select(F.explode(extract_matches("line", evidence_pattern)).alias("form"))
        .groupBy("form")
        .count()
    )
    is_capitalised = F.col("form").rlike(r"\A\p{Lu}")
    word_scores = form_counts.groupBy(F.lower("form")).agg(
        F.sum(F.when(is_capitalised, F.col("count")).otherwise(-F.col("count"))).alias(
            "evidence"
        ),
        F.collect_list(F.when(is_capitalised, F.concat(F.lit("word="), "form"))).alias(
            "features"
        ),
    )
    return word_scores.filter(F.col("evidence") > 0).selectExpr(
        "explode(features) AS feature",
        "0 AS o_weight",
        "0 AS b_weight",
        "1 AS i_weight",
    )


def evaluate_entity_model(labelled: DataFrame, model: EntityModel) -> DataFrame:
    """Return one row of counts, precision, recall and F1 for (passage_id, text, mentions) data.

    Predictions are matched by text within each passage, and each label matches at most once.
    Metrics with a zero denominator are reported as 0.
    """
    predictions = model(labelled.select("passage_id", "text")).withColumn(
        "is_found", F.lit(True)
    )
    labels = labelled.selectExpr(
        "passage_id", "explode(mentions) AS entity", "false AS is_found"
    )
    counts = (
        predictions.unionByName(labels.dropna())
        .groupBy("passage_id", "entity")
        .agg(
            F.count_if(~F.col("is_found")).alias("listed"),
            F.count_if("is_found").alias("found"),
        )
    )
    return counts.selectExpr(
        "zeroifnull(sum(listed)) AS n_labelled",
        "zeroifnull(sum(found)) AS n_found",
        "zeroifnull(sum(least(listed, found))) AS n_correct",
    ).selectExpr(
        "*",
        "zeroifnull(try_divide(n_correct, n_found)) AS precision",
        "zeroifnull(try_divide(n_correct, n_labelled)) AS recall",
        "zeroifnull(try_divide(2 * n_correct, n_found + n_labelled)) AS f1",
    )
