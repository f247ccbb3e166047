"""Exact substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size window of words gets a Rabin-Karp hash. Spark groups by hash and finds the
minimum ``doc_id`` per group. In all other documents the window is a duplicate. Overlapping or
adjacent duplicates are merged into maximal intervals, which are then removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import Fields, to_list_array
from corvane.llm.support.corpus_totals import BatchEntries, with_corpus_totals
from corvane.llm.support.words import to_binary_array, split_words

# Odd bases for two independent hashes: one identifies a window, the other selects its shard.
_KEY_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD1342543DE82EF95

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a ``window`` that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Removed words and their trailing
    whitespace are dropped from ``text``, which is otherwise unchanged. ``n_words`` and ``n_removed``
    are word counts, and ``removed`` lists the [start, end) intervals as word offsets in the input.

    Windows are matched against the original input. Duplicates within a document, or between rows
    with the same id, are kept. Null ids rank last, and null texts stay null. Windows are compared
    by hash; the false positive probability per window is below 1e-9 even for a 100 TB corpus.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    return with_corpus_totals(
        docs, rank, partial(_Windows, window), np.minimum, _RESULT_SCHEMA
    )


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, size: int, base: int
) -> np.ndarray:
    """Compute ``sum(tokens[s + j] * base ** j for j in range(size))`` mod 2 ** 64 for each start."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens * powers))
    return (prefix_sums[starts + size] - prefix_sums[starts]) * inverse_powers[starts]


class _Windows:
    """The sliding word windows of a batch, each tagged with its document's rank."""

    def __init__(self, size: int, texts: pa.Array, ranks: np.ndarray) -> None:
        self._size = size
        self._texts = texts
        self._words = split_words(texts)
        self._starts = self._words.window_starts(size)
        self._owners = self._words.owners[self._starts]
        self._ranks = ranks[self._owners]

    def entries(self) -> BatchEntries:
        hash_windows = partial(
            rolling_hashes, self._words.hashes(), self._starts, self._size
        )
        routes = (hash_windows(_ROUTE_BASE) >> 32).astype(np.uint32)
        return BatchEntries(hash_windows(_KEY_BASE), routes, self._ranks)

    def results(self, totals: np.ndarray, slots: np.ndarray) -> Fields:
        is_duplicate = totals[slots] < self._ranks
        starts = self._starts[is_duplicate]
        row_indices = self._owners[is_duplicate]
        is_new_interval = (np.diff(starts, prepend=0) > self._size) | (
            np.diff(row_indices, prepend=-1) > 0
        )
        starts, ends, row_indices = (
            starts[is_new_interval],
            starts[np.roll(is_new_interval, -1)] + self._size,
            row_indices[is_new_interval],
        )
        doc_offsets = self._words.firsts[row_indices]
        n_texts = len(self._texts)
        return {
            "text": self._without(row_indices, starts, ends),
            "n_words": self._words.counts,
            "n_removed": np.bincount(row_indices, ends - starts, n_texts).astype(
                np.int64
            ),
            "removed": to_list_array(
                row_indices,
                n_texts,
                {"start": starts - doc_offsets, "end": ends - doc_offsets},
            ),
        }

    def _without(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        words = self._words
        sizes = pc.binary_length(self._texts).fill_null(0).to_numpy().astype(np.int64)
        # In the batch's byte buffer, each text is followed by one separator space.
        text_ends = np.cumsum(sizes + 1) - 1
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], text_ends[row_indices]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = False
        for start, end in zip(byte_starts, byte_ends):
            keep_mask[start:end] = False
        np.subtract.at(sizes, row_indices, byte_ends - byte_starts)
        remaining_bytes = np.frombuffer(words.data, np.uint8)[keep_mask]
        texts = to_binary_array(remaining_bytes, np.append(0, np.cumsum(sizes))).cast(
            pa.string()
        )
        return pc.if_else(self._texts.is_valid(), texts, None)
