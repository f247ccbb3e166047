"""Capitalisation-based entity extraction and mention counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.functions.text import extract_matches
from corvane.operators.books.passages import (
    WORD_SEPARATOR,
    SENTENCE_END,
    passages,
    to_plain_text,
    with_offset,
)
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.workspace import Stored

# A mention is two or more capitalised words. Possessive quantifiers avoid a stack overflow on
# very long matches.
_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
MENTION_PATTERN = rf"{_WORD_PATTERN}(?: {_WORD_PATTERN})++"
_MENTION_OR_LINE_END = rf"{_WORD_PATTERN}(?:{WORD_SEPARATOR}{_WORD_PATTERN})++|\n"
# Character pairs that can occur within a mention or a sentence terminator. It is safe to split
# text between any other pair, and after an empty line.
_INSEPARABLE = rf"\p{{Lu}}\p{{Ll}}|\p{{Ll}}\p{{Ll}}|\p{{Ll}}{WORD_SEPARATOR}|{WORD_SEPARATOR}\p{{Lu}}|{SENTENCE_END}"
_OUTSIDE_MENTION = rf"(?!{_INSEPARABLE}).(?=.)|\A\n"


def extract_entities(text: Column | str) -> Column:
    """Return an array of the entity mentions in ``text``, in order and including duplicates."""
    return extract_matches(text, MENTION_PATTERN)


def mentions(lines: DataFrame) -> DataFrame:
    """Return (book_id, entity) for every mention, including those that span a line break."""
    passage_mentions = passages(
        lines,
        [_OUTSIDE_MENTION],
        [extract_entities(to_plain_text("text")).alias("found")],
    )
    return passage_mentions.select("book_id", F.explode("found").alias("entity"))


def locate_mentions(lines: DataFrame) -> DataFrame:
    """Return (book_id, mention_no, line_no, entity), with the line on which each mention starts."""
    passage_mentions = passages(
        lines, [_OUTSIDE_MENTION], [_mentions_with_lines().alias("found")]
    )
    stored_mentions = Stored(
        passage_mentions.withColumn("n", F.size("found")), "mentions"
    )
    exploded = with_offset(stored_mentions, "passage_no", "n").select(
        "book_id", "n_before", F.posexplode("found").alias("index", "mention")
    )
    return exploded.selectExpr(
        "book_id", "n_before + index + 1 AS mention_no", "mention.*"
    )


def _mentions_with_lines() -> Column:
    """Extract a passage's (line_no, entity) pairs in a single pass over its text.

    The text is reduced to mentions and newlines. Newlines inside a mention are moved after it,
    so each mention stays intact on the line where it starts.
    """

    def move_newlines_to_end(match: Column) -> Column:
        return F.concat(
            to_plain_text(match), F.lit(";"), F.regexp_replace(match, r"[^\n]", "")
        )

    def extract_line_mentions(line: Column, index: Column) -> Column:
        line_no = F.col("line_nos")[index].alias("line_no")
        return F.transform(
            extract_entities(line),
            lambda entity: F.struct(line_no, entity.alias("entity")),
        )

    mention_text = F.array_join(
        F.transform(
            extract_matches("text", _MENTION_OR_LINE_END), move_newlines_to_end
        ),
        "",
    )
    return F.flatten(F.transform(F.split(mention_text, "\n"), extract_line_mentions))


def sentence_entities(lines: DataFrame) -> DataFrame:
    """Return distinct (book_id, sentence_no, entity) rows. Sentences may span multiple lines."""
    entities_per_sentence = F.transform(
        F.split(to_plain_text("text"), SENTENCE_END),
        lambda text: F.array_distinct(extract_entities(text)),
    )
    passage_sentences = passages(
        lines, [_OUTSIDE_MENTION], [entities_per_sentence.alias("sentences")]
    )
    stored_sentences = Stored(
        passage_sentences.withColumn("ends", F.size("sentences") - 1), "sentences"
    )
    sentences = with_offset(stored_sentences, "passage_no", "ends").select(
        "book_id", "ends_before", F.posexplode("sentences").alias("index", "entities")
    )
    return sentences.selectExpr(
        "book_id", "ends_before + index AS sentence_no", "explode(entities) AS entity"
    ).distinct()


def count_co_mentions(lines: DataFrame) -> DataFrame:
    """Count sentence-level co-occurrences as (entity_a, entity_b, n_sentences, n_books).

    Every pair is needed in the output, so the self-join is salted to spread sentences with many
    entities across several tasks.
    """
    join_keys = ["book_id", "sentence_no"]
    entities = Stored(sentence_entities(lines), "entities")
    pair_counts = entities.frame.groupBy(*join_keys).agg(
        (F.count("*") * F.count("*")).alias("pairs")
    )
    hot_keys = find_hot_keys(
        pair_counts, join_keys, at_most=entities.rows**2, weight="pairs"
    )
    left, right = (
        entities.frame.withColumnRenamed("entity", f"entity_{side}") for side in "ab"
    )
    return (
        salted_join(left, right, join_keys, hot_keys)
        .filter(F.col("entity_a") < F.col("entity_b"))
        .groupBy("entity_a", "entity_b")
        .agg(
            F.count("*").alias("n_sentences"),
            F.count_distinct("book_id").alias("n_books"),
        )
    )


def count_mentions(found: DataFrame) -> DataFrame:
    """Aggregate (book_id, entity) mentions into (entity, n, n_books)."""
    return found.groupBy("entity").agg(
        F.count("*").alias("n"), F.count_distinct("book_id").alias("n_books")
    )


def frequent_entities(found: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find frequent entities using a fixed-size sketch, without shuffling the mentions.

    Returns (entity, n_estimate, n_total). Entities with at least ``min_share`` of all mentions are
    always included, and those with less than half that share are always excluded.
    """
    # The sketch's error is at most 3.5 / max_tracked of the total, which is below min_share / 4.
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    sketch = found.selectExpr(
        f"approx_top_k(entity, {top_k}, {max_tracked}) AS top", "count(*) AS n_total"
    )
    estimates = sketch.select(F.inline("top").alias("entity", "n_estimate"), "n_total")
    return estimates.filter(
        F.col("n_estimate") >= F.col("n_total") * (0.75 * min_share)
    )
