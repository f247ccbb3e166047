"""Detect benchmark contamination in documents, including edited copies of benchmark items.

Benchmark items and item-sized sliding windows over each document are hashed by sampling CGK
embeddings, with enough repetitions to reach the target recall. Signature collisions are verified
using the exact edit distance between the full item and the candidate region of the document.

A lossless prefilter reduces the work: one edit changes at most three word trigrams, so a window
that shares too few trigrams with the items cannot match any of them and is not embedded.
"""

import math
import warnings
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import (
    Fields,
    get_batch_bytes,
    apply_text_udf,
    temp_column_name,
    sanitize_utf8,
)
from corvane.llm.support.cgk import Walks, calibrate_walks, substring_edit_distance
from corvane.llm.support.words import (
    START_TOKEN_HASH,
    WordSpans,
    longer_ngrams,
    split_normalized_words,
    splitmix64_mix,
)
from corvane.workspace import Stored

# Window sizes in words. Each item uses the largest that fits, so similar lengths share windows.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48, 58)
# Longer items are indexed in equal chunks; at least one chunk has at most the average edit count.
_MAX_CHUNK_LENGTH = 64
_TRIGRAM_HASH_BITS = 23
_SIGNATURE_BATCH_SIZE = 1 << 16
# Scripts without spaces between words. As with Han, each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_LEAKS_SCHEMA = "array<struct<item_id long, edits int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching of benchmark items.

    An item of n words matches a passage within ``max_edit_rate * n`` word-level edits. ``recall``
    is the probability of finding a passage with that many edits, whether scattered or contiguous;
    exact matches are always found. Each signature samples ``n_samples`` symbols. Items shorter than
    ``min_words`` words must match exactly. Those that also have fewer than ``min_chars`` letters
    and digits, such as "yes", are too short to show contamination and are skipped with a warning.
    """

    max_edit_rate: float = 0.15
    recall: float = 0.98
    n_samples: int = 4
    min_words: int = 8
    seed: int = 0
    min_chars: int = 8

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                f"Need 0 <= max_edit_rate < 0.5 and 0 < recall < 1, not {self}"
            )
        if min(self.n_samples, self.min_words, self.min_chars) < 1:
            raise ValueError(
                f"Need at least one sample, one word and one character, not {self}"
            )

    def max_edits(self, n_words: int) -> int:
        return self.edits_in(n_words) if n_words >= self.min_words else 0

    def edits_in(self, n_words: int) -> int:
        """Return the edit budget for ``n_words`` words, ignoring the ``min_words`` threshold."""
        return math.floor(self.max_edit_rate * n_words + 1e-9)

    def walks(self, window_size: int, max_edits: int) -> Walks:
        return calibrate_walks(
            window_size, max_edits, self.recall, self.n_samples, self.seed
        )


# Cached functions are pickled by name, so code sent to executors must not reference this one.
_cached_walks = cache(MatchConfig.walks)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``, the (item_id, edits) of each match sorted by id, and a ``contaminated`` flag.

    ``items`` has the columns (item_id, text). Matching ignores case and punctuation. Null and empty
    texts never match, on either side. Item rows are deduplicated, and a null id is reported as
    null. About ``index_bytes`` of items are indexed and sent to the executors at a time, so larger
    benchmarks require extra scans of the documents. Those scans materialise only their matches.
    """
    clean_items = items.select(
        F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    distinct_items = clean_items.filter("text != ''").distinct()
    stored_items = Stored(distinct_items, "items", size=F.sum(F.octet_length("text")))
    n_passes = math.ceil((stored_items["size"] or 1) / index_bytes)
    get_walks = partial(_cached_walks, config)
    batch_bytes = get_batch_bytes(docs.sparkSession)

    def search_shard(shard_id: int) -> Column:
        shard = stored_items.frame.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == shard_id
        )
        index = _SignatureIndex(shard.toArrow(), config, get_walks)
        return apply_text_udf(
            "text", index.search, f"leaks {_LEAKS_SCHEMA}", batch_bytes
        )["leaks"]

    result = docs.withColumn("leaks", search_shard(0))
    if n_passes > 1:
        join_key = temp_column_name()
        extra_leaks_col = temp_column_name()
        matches = _find_matching_documents(
            docs, map(search_shard, range(1, n_passes))
        ).toDF(join_key, extra_leaks_col)
        joined = result.withColumn(join_key, _document_key()).join(
            matches, join_key, "left"
        )
        leaks = F.coalesce(F.concat("leaks", extra_leaks_col), "leaks")
        result = joined.withColumn("leaks", leaks).drop(join_key, extra_leaks_col)
    stored_items.release()
    return result.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _document_key() -> Column:
    """Build the join key. Matches depend only on the text; the id prevents skew from duplicates."""
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def _find_matching_documents(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Return (identity, leaks) for documents with any match, scanning ``docs`` once per search."""
    matches = (
        docs.select(_document_key().alias("identity"), F.explode(leaks))
        for leaks in searches
    )
    scans = [Stored(df.distinct(), "leaks") for df in matches]
    by_document = reduce(DataFrame.union, (scan.frame for scan in scans)).groupBy(
        "identity"
    )
    merged = Stored(by_document.agg(F.collect_list("col").alias("leaks")), "leaks")
    for scan in scans:
        scan.release()
    return merged.frame


def _words(texts: pa.Array) -> WordSpans:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        digits=True,
    )


def _filter_short_items(
    words: WordSpans, item_ids: list[int | None], config: MatchConfig
) -> np.ndarray:
    """Return the indices of items long enough to search for, and warn about any skipped items."""
    is_searchable = words.counts >= config.min_words
    for item in np.flatnonzero(~is_searchable):
        span = slice(*words.firsts[item : item + 2])
        tokens = (
            words.data[start:end].decode()
            for start, end in zip(words.starts[span], words.ends[span])
        )
        is_searchable[item] = sum(map(len, tokens)) >= config.min_chars
    if skipped_ids := [item_ids[item] for item in np.flatnonzero(~is_searchable)]:
        message = f"Items under min_chars={config.min_chars} are not searched for: {skipped_ids}"
        warnings.warn(message, stacklevel=2)
    return np.flatnonzero(is_searchable)


class _SignatureIndex:
    """Signature index for one shard of benchmark items, grouped by window size."""

    def __init__(
        self, items: pa.Table, config: MatchConfig, get_walks: Callable[..., Walks]
    ) -> None:
        words = _words(items["text"].combine_chunks())
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._tokens = words.hashes()
        self._firsts = words.firsts
        chunk_groups = defaultdict(list)
        for item in _filter_short_items(words, self._ids, config):
            n_chunks = math.ceil(words.counts[item] / _MAX_CHUNK_LENGTH)
            length = words.counts[item] // n_chunks
            bucket = bisect_right(_WINDOW_SIZES, length) - 1
            max_length = (*_WINDOW_SIZES, _MAX_CHUNK_LENGTH)[bucket + 1]
            max_edits = (
                config.edits_in(max_length)
                if config.max_edits(words.counts[item])
                else 0
            )
            chunk_groups[_WINDOW_SIZES[bucket], max_edits] += [
                (item, i * length) for i in range(n_chunks)
            ]
        self._tables = []
        for (size, max_edits), chunks in chunk_groups.items():
            item_indices, offsets = np.array(chunks).T
            windows = sliding_window_view(self._tokens, size)[
                words.firsts[item_indices] + offsets
            ]
            hasher = get_walks(size, max_edits) if max_edits else _ExactMatchHasher()
            self._tables.append(
                _SignatureTable(windows, item_indices, offsets, max_edits, hasher)
            )

    def search(self, texts: pa.Array) -> Fields:
        words = _words(texts)
        # Pad because the best window for a passage with deletions may extend beyond its text.
        tokens = np.pad(
            words.hashes(), _MAX_CHUNK_LENGTH, constant_values=START_TOKEN_HASH
        )
        trigrams = _triples(tokens)
        doc_indices = words.owners
        streams = [
            table.collisions(tokens, trigrams, doc_indices) for table in self._tables
        ]
        leaks: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        # Items sharing a template cause thousands of collisions, so buffer one text's at a time.
        for doc_index, collisions in groupby(
            merge(*streams, key=itemgetter(0)), key=itemgetter(0)
        ):
            start, end = (
                words.firsts[doc_index : doc_index + 2] + _MAX_CHUNK_LENGTH
            ).tolist()
            candidates = sorted({(item, pos - start) for _, item, pos in collisions})
            for item, item_candidates in groupby(candidates, key=itemgetter(0)):
                edits = self._edits(
                    item, tokens[start:end], [pos for _, pos in item_candidates]
                )
                if edits is not None:
                    leaks[doc_index].append((self._ids[item], edits))
        return {"leaks": leaks}

    def _edits(self, item: int, text: np.ndarray, positions: list[int]) -> int | None:
        """Return the item's minimum edit distance near ``positions``, or None if over the limit."""
        pattern = self._tokens[self._firsts[item] : self._firsts[item + 1]].tolist()
        max_edits = self._matching.max_edits(len(pattern))
        regions = _merge_candidate_regions(
            positions, len(pattern), max_edits + min(len(pattern), _MAX_CHUNK_LENGTH)
        )
        edits = min(
            substring_edit_distance(pattern, text[region].tolist())
            for region in regions
        )
        return edits if edits <= max_edits else None


class _ExactMatchHasher:
    """Replacement for `Walks` when no edits are allowed: hashes a full window to one signature."""

    def __len__(self) -> int:
        return 1

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, word_hashes: splitmix64_mix(acc) ^ word_hashes, windows.T
        )[None]


class _SignatureTable:
    """Hash tables for one window size, stored as a single sorted array of signatures."""

    def __init__(
        self,
        windows: np.ndarray,
        item_indices: np.ndarray,
        offsets: np.ndarray,
        max_edits: int,
        hasher: Walks | _ExactMatchHasher,
    ) -> None:
        self._size = windows.shape[1]
        self._items = item_indices
        self._offsets = offsets
        self._min_triples = self._size - 2 - 3 * max_edits
        self._triples = np.unique(_triples(windows.ravel()))
        self._walks = hasher
        signatures = hasher.signatures(windows).ravel()
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._pieces = (order % len(windows)).astype(np.int32)

    def collisions(
        self, tokens: np.ndarray, trigrams: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, candidate start) per collision, in document order.

        One window is centred on each word and attributed to the document containing that word.
        """
        base_offset = _MAX_CHUNK_LENGTH - self._size // 2
        candidate_starts = base_offset + self._hopeful(
            trigrams[base_offset:], len(doc_indices)
        )
        batch_size = _SIGNATURE_BATCH_SIZE // len(self._walks)
        for batch_start in range(0, len(candidate_starts), batch_size):
            starts = candidate_starts[batch_start : batch_start + batch_size]
            signatures = self._walks.signatures(
                sliding_window_view(tokens, self._size)[starts]
            ).T
            ends = np.searchsorted(self._signatures, signatures, side="right")
            counts = ends - np.searchsorted(self._signatures, signatures)
            has_hit = counts.any(axis=1)
            for start, bucket_ends, sizes in zip(
                starts[has_hit], ends[has_hit], counts[has_hit]
            ):
                slots = np.repeat(bucket_ends - np.cumsum(sizes), sizes) + np.arange(
                    sizes.sum()
                )
                chunks, doc_index = np.unique(self._pieces[slots]), int(
                    doc_indices[start - base_offset]
                )
                hits = zip(
                    self._items[chunks].tolist(),
                    (start - self._offsets[chunks]).tolist(),
                )
                yield from ((doc_index, item, pos) for item, pos in hits)

    def _hopeful(self, trigrams: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the start offsets of windows that share enough trigrams with the indexed items."""
        is_indexed = np.zeros(1 << _TRIGRAM_HASH_BITS, bool)
        is_indexed[self._triples] = True
        prefix_sums = np.cumsum(is_indexed[trigrams], dtype=np.int32)
        overlap_counts = (
            prefix_sums[self._size - 1 :][:n_windows] - prefix_sums[1:][:n_windows]
        )
        return np.flatnonzero(overlap_counts >= self._min_triples)


def _triples(tokens: np.ndarray) -> np.ndarray:
    """Return a truncated hash of the word trigram ending at each position."""
    hashes = longer_ngrams(longer_ngrams(tokens, tokens), tokens)
    return (hashes >> (64 - _TRIGRAM_HASH_BITS)).view(np.int64)


def _merge_candidate_regions(
    starts: list[int], length: int, margin: int
) -> list[slice]:
    """Return padded slices around ``starts``, merging overlaps. ``starts`` must be ascending."""
    regions: list[slice] = []
    for start in starts:
        region_start = max(start - margin, 0)
        if regions and region_start <= regions[-1].stop:
            region_start = regions.pop().start
        regions.append(slice(region_start, start + length + margin))
    return regions
