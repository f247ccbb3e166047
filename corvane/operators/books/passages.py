"""Process text across line breaks without collecting a whole book into one row.

A book's text is its lines in ``line_no`` order, joined by a single space. This module joins them
with a newline instead. Lines never contain one, so every character can be traced to its line.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.ordering import add_running_totals
from corvane.operators.skew import broadcast_if_small
from corvane.workspace import Stored

WORD_SEPARATOR = r"[ \n]"
SENTENCE_END = r"[.!?]\s"

_SCANNED_BLOCK_SCHEMA = (
    "book_id long, block struct<file string, start long, place long>, "
    "text string, line_nos array<long>"
)


def group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into bounded blocks: (book_id, block, text, line_nos).

    Every line in ``text`` ends with a newline, and ``line_nos`` holds the line numbers.

    Text files read by `scan_books` need no shuffle because their lines are already ordered. For
    these, ``block`` is a struct that sorts in book order, and ``line_nos`` is monotonic only
    within an input split.
    """
    block_size = settings.get_block_lines(lines.sparkSession)
    if "line_no" not in lines.columns:
        scanned = lines.select("book_id", "split.*", "place", "line")
        return scanned.mapInArrow(
            partial(_concat_line_runs, block_size), _SCANNED_BLOCK_SCHEMA
        )
    grouped = lines.groupBy(
        "book_id", F.expr(f"line_no div {block_size}").alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    text = F.concat(F.array_join("lines.line", "\n"), F.lit("\n"))
    return grouped.select(
        "book_id", "block", text.alias("text"), F.col("lines.line_no").alias("line_nos")
    )


def _concat_line_runs(
    size: int, arriving: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arriving:
        is_block_start = np.arange(len(batch)) % size == 0
        for key in batch.select(["file", "start"]).columns:
            is_block_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                zero_copy_only=False
            )
        first_rows = batch.filter(is_block_start)
        offsets = np.append(np.flatnonzero(is_block_start), len(batch))
        group_by_block = partial(pa.ListArray.from_arrays, offsets.astype(np.int32))
        joined_lines = pc.binary_join(
            group_by_block(batch["line"].cast(pa.string())), "\n"
        )
        columns = {
            "book_id": first_rows["book_id"],
            "block": first_rows.select(["file", "start", "place"]).to_struct_array(),
            "text": pc.binary_join_element_wise(joined_lines, "", "\n"),
            "line_nos": group_by_block(batch["place"]),
        }
        yield pa.record_batch(columns)


def to_plain_text(text: Column | str) -> Column:
    """Replace the newlines in block or passage text with spaces."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def assemble_book_texts(lines: DataFrame) -> DataFrame:
    """Return one (book_id, n_lines, n_chars, text) row per book. Each text must be under 2 GB."""
    books = (
        group_lines_into_blocks(lines)
        .groupBy("book_id")
        .agg(
            F.sum(F.size("line_nos")).alias("n_lines"),
            (F.sum(F.length("text")) - 1).alias("n_chars"),
            F.sort_array(
                F.collect_list(F.struct("block", to_plain_text("text").alias("text")))
            ).alias("parts"),
        )
    )
    text = F.left(F.array_join("parts.text", ""), F.col("n_chars").cast("int"))
    return books.select("book_id", "n_lines", "n_chars", text.alias("text"))


def passages(
    lines: DataFrame,
    split_patterns: Sequence[str],
    output_cols: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Split books at safe boundaries, returning (book_id, passage_no) and ``output_cols``.

    ``split_patterns`` are regexes, in priority order, after whose matches text may be split. Each
    block is split at its first and last match. The middle becomes a passage with no further
    shuffle, and the tail and head fragments of adjacent blocks are merged into a separate passage.
    A passage therefore exceeds two blocks only if the text has no split point for that long.

    ``output_cols`` are computed from a passage's ``text`` and ``line_nos`` before materialisation.
    Concatenating the texts in ``passage_no`` order reproduces the book plus a trailing newline.
    """
    split_blocks = _split_block_boundaries(
        group_lines_into_blocks(lines), split_patterns
    )
    blocks = Stored(
        split_blocks.withColumn("kept", F.struct(*output_cols)).drop(
            "text", "line_nos"
        ),
        "blocks",
    )
    boundaries = add_running_totals(
        blocks.frame.drop("kept"),
        ["book_id"],
        ["block"],
        ["is_cut"],
        at_most=blocks.rows,
    )
    boundary_id = F.col("is_cut_before")
    head_key, middle_key, tail_key = (
        F.struct("block", F.lit(part).alias("part")) for part in range(3)
    )
    fragments = F.array(
        F.struct(
            boundary_id.alias("seam"),
            head_key.alias("place"),
            F.col("head").alias("end"),
        ),
        F.struct(
            (boundary_id + 1).alias("seam"),
            tail_key.alias("place"),
            F.col("tail").alias("end"),
        ),
    )
    boundary_passages = (
        boundaries.select(
            "book_id", F.inline(F.slice(fragments, 1, F.col("is_cut") + 1))
        )
        .groupBy("book_id", "seam")
        .agg(F.sort_array(F.collect_list(F.struct("place", "end.*"))).alias("ends"))
        .withColumn("text", F.array_join("ends.text", ""))
        .withColumn("line_nos", F.flatten("ends.line_nos"))
        .select("book_id", F.col("ends")[0]["place"].alias("passage_no"), *output_cols)
    )
    middle_passages = blocks.frame.select(
        "book_id", middle_key.alias("passage_no"), "kept.*"
    )
    return middle_passages.unionByName(boundary_passages)


def _split_block_boundaries(
    book_blocks: DataFrame, split_patterns: Sequence[str]
) -> DataFrame:
    """Split ``head`` and ``tail`` off each block. With no match, all the text goes to ``head``."""
    length = F.length("text")

    def find_match_end(prefix: str) -> Column:
        matches = [
            F.regexp_substr("text", F.lit(rf"(?s)\A{prefix}(?:{pattern})"))
            for pattern in split_patterns
        ]
        return F.length(F.coalesce(*matches))

    def slice_block(start: Column, end: Column) -> Column:
        first_line, last_line = (
            F.regexp_count(F.left("text", offset), F.lit("\n"))
            for offset in (start, end)
        )
        return F.struct(
            F.substr("text", start + 1, end - start).alias("text"),
            F.slice("line_nos", first_line + 1, last_line - first_line + 1).alias(
                "line_nos"
            ),
        )

    with_splits = book_blocks.withColumns(
        {"first_cut": find_match_end(".*?"), "last_cut": find_match_end(".*")}
    )
    first_split = F.coalesce("first_cut", length)
    last_split = F.coalesce("last_cut", length)
    return with_splits.select(
        "book_id",
        "block",
        F.col("first_cut").isNotNull().cast("int").alias("is_cut"),
        slice_block(F.lit(0), first_split).alias("head"),
        slice_block(first_split, last_split).alias("middle"),
        slice_block(last_split, length).alias("tail"),
    ).select("book_id", "block", "is_cut", "head", "middle.*", "tail")


def with_offset(table: Stored, order_col: str, count_col: str) -> DataFrame:
    """Add ``<count_col>_before``, the running total over the preceding rows of the same book.

    Only the keys and counts are sorted; the totals are then joined back to the full rows.
    """
    join_keys = ["book_id", order_col]
    counts = table.frame.select(*join_keys, count_col)
    running_totals = add_running_totals(
        counts, ["book_id"], [order_col], [count_col], at_most=table.rows
    )
    offsets = running_totals.select(*join_keys, f"{count_col}_before")
    return table.frame.join(broadcast_if_small(offsets, table.rows), join_keys)
