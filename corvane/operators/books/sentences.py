"""Sentence splitting and tokenisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.functions.text import extract_matches
from corvane.operators.books.passages import SENTENCE_END, group_lines_into_blocks
from corvane.operators.ordering import add_running_totals
from corvane.operators.skew import broadcast_if_small
from corvane.workspace import Stored

# A sequence of letters, combining marks and numbers, or a single punctuation or symbol character.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[\p{P}\p{S}]"


def tokenise_sentences(lines: DataFrame) -> DataFrame:
    """Return one (book_id, sentence_no, pos, token) row per token, with zero-based indices.

    A sentence ends at '.', '!' or '?' followed by whitespace. The terminator is itself a token, so
    a complete sentence is never empty. Tokens never span lines, so each block is tokenised
    independently and only needs its starting sentence number and token offset.
    """
    sentences = F.split("text", f"(?<={SENTENCE_END})")
    blocks_with_counts = group_lines_into_blocks(lines).select(
        "book_id",
        "block",
        "text",
        (F.size(sentences) - 1).alias("ends"),
        F.regexp_count(F.element_at(sentences, -1), F.lit(TOKEN_PATTERN)).alias(
            "open_tokens"
        ),
    )
    blocks = Stored(blocks_with_counts, "blocks")
    block_offsets = broadcast_if_small(_block_start_offsets(blocks), blocks.rows)
    fragments = blocks.frame.join(block_offsets, ["book_id", "block"]).select(
        "book_id",
        "first_sentence",
        "first_pos",
        F.posexplode(sentences).alias("part", "sentence"),
    )
    tokens = fragments.select(
        "*",
        F.posexplode(extract_matches("sentence", TOKEN_PATTERN)).alias(
            "index", "token"
        ),
    )
    token_offset = F.when(F.col("part") == 0, F.col("first_pos")).otherwise(0)
    return tokens.select(
        "book_id",
        (F.col("first_sentence") + F.col("part")).alias("sentence_no"),
        (token_offset + F.col("index")).alias("pos"),
        "token",
    )


def _block_start_offsets(blocks: Stored) -> DataFrame:
    """Return the sentence number and token position at which each block starts."""
    counts = blocks.frame.drop("text")
    sentence_offsets = add_running_totals(
        counts, ["book_id"], ["block"], ["ends"], at_most=blocks.rows
    )
    # Emit two rows per block: one for the sentence it starts in, and one with its trailing token
    # count for the sentence it ends in. These may be the same sentence.
    boundaries = sentence_offsets.selectExpr(
        "book_id",
        "block",
        """stack(2, false, ends_before, 0, true, ends_before + ends, open_tokens)
           AS (leaving, sentence_no, tokens)""",
    )
    token_offsets = add_running_totals(
        boundaries,
        ["book_id", "sentence_no"],
        ["block", "leaving"],
        ["tokens"],
        2 * blocks.rows,
    )
    return token_offsets.filter(~F.col("leaving")).selectExpr(
        "book_id",
        "block",
        "sentence_no AS first_sentence",
        "tokens_before AS first_pos",
    )
