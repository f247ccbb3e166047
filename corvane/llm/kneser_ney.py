"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as Spark tables.

N-grams are not pruned, so the model is as large as its training text. It stores counts, which take
far less space than probabilities, in one table per n-gram order. Scoring looks up the counts of the
distinct n-grams in each batch and interpolates them. The lookups are several times the size of the
text, so a corpus is scored in chunks, each of which releases its disk space before the next starts.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from corvane.llm.support.batches import (
    ROW_BYTES,
    get_batch_bytes,
    rebatch_by_text_size,
    sanitize_utf8,
)
from corvane.llm.support.corpus_totals import (
    compress_blocks,
    require_deterministic_scan,
    decompress_blocks,
)
from corvane.llm.support.count_tables import (
    COUNT_BLOCK_SCHEMA,
    KEY_BLOCK_SCHEMA,
    CountTable,
    counts_from_responses,
    partition_by_shard,
)
from corvane.llm.support.words import (
    END_TOKEN_HASH,
    START_TOKEN_HASH,
    longer_ngrams,
    split_words,
)
from corvane.workspace import BucketedTable, Stored, short_lived_shuffles

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Highest-order n-grams store only their occurrence count. Lower orders store five values: the
# continuation count, the number of successors with counts of 1, 2 and 3+, and the sum of the 3+ counts.
_HISTORY_WIDTH = 5
# Each chunk scans the corpus and the model once, so the chunk count must not grow with the corpus.
_MAX_CHUNKS = 10
_MIN_BATCHES_PER_CHUNK = 3


@dataclass(frozen=True)
class KneserNey:
    """An n-gram language model. ``levels`` holds counts keyed by n-gram hash, starting at n = 1.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    """

    order: int
    levels: Sequence[CountTable]

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> "KneserNey":
        """Fit the model on all non-null ``text`` values. With none, every text has probability 1."""
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}")
        texts = texts.filter("text IS NOT NULL")
        with short_lived_shuffles(texts.sparkSession):
            _, n_batches = _count_rows_and_batches(texts)
            batches = _store_batches(texts, F.lit(0), order, n_batches)
            levels = [_count_highest_order(batches, order, n_batches)]
            for n in range(order - 1, 0, -1):
                levels.insert(0, _count_lower_order(batches, n, levels[0]))
        batches.release()
        return cls(order, levels)

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``perplexity``. An empty text has one token.

        ``docs`` is scanned more than once, so it must be deterministic, like a table scan.
        """
        row = F.struct("*").dropFields("text", "n_tokens", "perplexity")
        scored_chunks = []
        with short_lived_shuffles(docs.sparkSession):
            n_rows, total_batches = _count_rows_and_batches(docs)
            n_chunks = min(max(total_batches // _MIN_BATCHES_PER_CHUNK, 1), _MAX_CHUNKS)
            n_batches = math.ceil(total_batches / n_chunks)
            for chunk_id in range(n_chunks):
                chunk_docs = docs.filter(
                    F.pmod(F.xxhash64("text"), F.lit(n_chunks)) == chunk_id
                )
                batches = _store_batches(chunk_docs, row, self.order, n_batches)
                scored_chunks.append(Stored(self._scored(batches, n_batches), "scores"))
                batches.release()
        scored = reduce(DataFrame.union, [chunk.frame for chunk in scored_chunks])
        require_deterministic_scan(scored.count() == n_rows)
        return scored.select("row.*", "n_tokens", "perplexity")

    def _scored(self, batches: Stored, n_batches: int) -> DataFrame:
        widths = [level.width for level in self.levels]
        spectra = [level.spectrum for level in self.levels]
        total = self.levels[0].total

        def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _tokens(batch)

            def iter_token_counts() -> Iterator[np.ndarray]:
                for n, width in enumerate(widths, 1):
                    key_indices = np.unique(
                        _hash_ngrams(tokens, n), return_inverse=True
                    )[1]
                    yield counts_from_responses(
                        responses.filter(pc.field("n") == n), width
                    ).take(key_indices, 1)

            log_probs = np.log10(
                _token_probabilities(iter_token_counts(), spectra, total)
            )[tokens != START_TOKEN_HASH]
            ends = (
                np.flatnonzero(tokens[tokens != START_TOKEN_HASH] == END_TOKEN_HASH) + 1
            )
            lengths = np.diff(ends, prepend=0)
            perplexities = 10 ** (-np.add.reduceat(log_probs, ends - lengths) / lengths)
            rows = pc.list_flatten(batch["rows"])
            return pa.table(
                {"n_tokens": lengths, "perplexity": perplexities, "row": rows}
            )

        lookups = []
        for n, level in enumerate(self.levels, 1):
            requests = _key_blocks(batches, n, level.n_shards)
            lookups.append(level.look_up(requests, n_batches).withColumn("n", F.lit(n)))
        responses_by_batch = reduce(DataFrame.union, lookups).groupBy("batch")
        row_type = batches.frame.schema["rows"].dataType.elementType
        schema = StructType.fromDDL("n_tokens long, perplexity double").add(
            "row", row_type
        )
        return (
            batches.frame.groupBy("batch")
            .cogroup(responses_by_batch)
            .applyInArrow(score_batch, schema)
        )


def discounts(spectrum: Sequence[int]) -> Sequence[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(spectrum):
        base = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
        estimates = [
            k - (k + 1) * base * spectrum[k] / spectrum[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return _FALLBACK_DISCOUNTS


def _token_probabilities(
    levels: Iterable[np.ndarray], spectra: Sequence[Sequence[int]], total: int
) -> np.ndarray:
    """Compute each token's probability from the counts of the n-grams ending at it, unigrams first."""
    n1, n2, *higher_counts = spectra[0]
    probs = 1 / (sum(spectra[0]) + 1)
    n3_plus = sum(higher_counts)
    history_total = total
    for counts, spectrum in zip(levels, spectra):
        discount = np.array([0, *discounts(spectrum[:4])])
        backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
        mass = counts[0] - discount.take(counts[0], mode="clip") + backoff_mass * probs
        probs = np.where(history_total > 0, mass / np.maximum(history_total, 1), probs)
        del backoff_mass, mass
        if len(counts) == _HISTORY_WIDTH:
            n1, n2, n3_plus, n3_plus_total = np.roll(counts[1:], 1, axis=1)
            history_total = n1 + 2 * n2.astype(np.int64) + n3_plus_total
    return probs


def _count_rows_and_batches(docs: DataFrame) -> tuple[int, int]:
    row_bytes = F.zeroifnull(F.octet_length("text")) + F.lit(ROW_BYTES)
    n_rows, total_bytes = docs.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows, math.ceil((total_bytes or 1) / get_batch_bytes(docs.sparkSession))


def _store_batches(docs: DataFrame, row: Column, order: int, n_batches: int) -> Stored:
    """Tokenize the texts and store one row per batch: its id, its tokens and each text's ``row``."""
    spark = docs.sparkSession
    max_bytes = get_batch_bytes(docs.sparkSession)

    def tokenize(input_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(input_batches, max_bytes):
            tokens, _, _ = split_words(pc.ascii_lower(batch["text"])).marked_hashes(
                order - 1
            )
            encoded = pa.array(tokens).dictionary_encode()
            codes = compress_blocks(
                encoded.indices.to_numpy().astype(np.int64), np.array([0, len(tokens)])
            )
            vocabulary = [encoded.dictionary.to_numpy().tobytes()]
            rows = pa.ListArray.from_arrays([0, len(batch)], batch["row"])
            yield pa.record_batch({"words": vocabulary, "codes": codes, "rows": rows})

    texts = docs.select(sanitize_utf8("text").alias("text"), row.alias("row"))
    # A filtered scan leaves small partitions, and small batches duplicate more n-grams between them.
    texts = texts.coalesce(max(n_batches // 2, spark.sparkContext.defaultParallelism))
    schema = StructType.fromDDL("words binary, codes binary")
    schema.add("rows", ArrayType(texts.schema["row"].dataType))
    batches = texts.mapInArrow(tokenize, schema)
    batches_with_id = batches.withColumn("batch", F.monotonically_increasing_id())
    return BucketedTable(batches_with_id, "tokens", "batch", 2 * n_batches)


def _group_by_batch(batches: Stored) -> GroupedData:
    return batches.frame.drop("rows").groupBy("batch")


def _tokens(batch: pa.Table) -> np.ndarray:
    return np.frombuffer(batch["words"][0].as_py(), np.uint64)[
        decompress_blocks(batch["codes"])[0]
    ]


def _hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token. Only those ending at a start token span two texts."""
    return reduce(longer_ngrams, [tokens] * n)


def _key_blocks(batches: Stored, n: int, n_shards: int) -> DataFrame:
    def build_requests(batch: pa.Table) -> pa.Table:
        keys = np.sort(_hash_ngrams(_tokens(batch), n))
        is_first = np.append(True, keys[1:] != keys[:-1])
        return partition_by_shard(batch["batch"][0].as_py(), n_shards, keys[is_first])

    return _group_by_batch(batches).applyInArrow(build_requests, KEY_BLOCK_SCHEMA)


def _count_highest_order(batches: Stored, n: int, n_shards: int) -> CountTable:
    def count_batch(batch: pa.Table) -> pa.Table:
        tokens = _tokens(batch)
        keys, key_indices = np.unique(_hash_ngrams(tokens, n), return_inverse=True)
        counts = np.bincount(
            key_indices[tokens != START_TOKEN_HASH], minlength=len(keys)
        )
        return partition_by_shard(
            batch["batch"][0].as_py(), n_shards, keys, counts[np.newaxis]
        )

    return CountTable.add_up(
        _group_by_batch(batches).applyInArrow(count_batch, COUNT_BLOCK_SCHEMA),
        n_shards,
        1,
    )


def _count_lower_order(batches: Stored, n: int, higher_order: CountTable) -> CountTable:
    """Count each (n+1)-gram once toward its suffix and history, in the batch that receives its total."""
    n_shards = higher_order.n_shards

    def count_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _tokens(batch)
        totals = counts_from_responses(responses, 1)[0]
        _, higher_key_indices = np.unique(
            _hash_ngrams(tokens, n + 1), return_inverse=True
        )
        positions = np.empty(len(totals), np.int64)
        positions[higher_key_indices] = np.arange(len(tokens))
        positions = positions[totals > 0]
        totals = totals[totals > 0]
        keys, key_indices = np.unique(_hash_ngrams(tokens, n), return_inverse=True)
        counts = np.zeros((_HISTORY_WIDTH, len(keys)), np.int64)
        history_indices = key_indices[positions - 1]
        counts[0] = np.bincount(key_indices[positions], minlength=len(keys))
        for sums, increments in zip(
            counts[1:], (totals == 1, totals == 2, totals > 2, totals * (totals > 2))
        ):
            np.add.at(sums, history_indices, increments.astype(np.int64))
        return partition_by_shard(batch["batch"][0].as_py(), n_shards, keys, counts)

    cogrouped = _group_by_batch(batches).cogroup(
        higher_order.receipts().groupBy("batch")
    )
    return CountTable.add_up(
        cogrouped.applyInArrow(count_batch, COUNT_BLOCK_SCHEMA),
        n_shards,
        _HISTORY_WIDTH,
    )
