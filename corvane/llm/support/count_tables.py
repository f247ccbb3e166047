"""Materialized counts keyed by 64-bit hash, which text batches first populate and later query.

With one Spark row per key, the table and its shuffles would be many times the size of the text.
Each row is therefore a compressed block of sorted keys, at about six bytes per key, and shards are
range-partitioned. A hot key that occurs in every text is sent to its shard only once per batch.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import to_list_array
from corvane.llm.support.corpus_totals import compress_blocks, decompress_blocks
from corvane.workspace import BucketedTable

KEY_BLOCK_SCHEMA = "shard long, batch long, keys binary"
COUNT_BLOCK_SCHEMA = f"{KEY_BLOCK_SCHEMA}, counts binary"
_RESPONSE_SCHEMA = "shard long, batch long, counts binary"
_SHARD_SCHEMA = (
    "shard long, keys binary, counts binary, total long, spectrum array<long>, "
    "receipts array<struct<batch long, counts binary>>"
)
_SPECTRUM_SIZE = 5
# Each shard replica serves lookups for about this many batches' worth of keys.
_BATCHES_PER_REPLICA = 4


@dataclass(frozen=True)
class CountTable:
    """A sharded table with ``width`` counts per key, the first being the primary count."""

    shards: BucketedTable
    n_shards: int
    width: int

    @classmethod
    def add_up(cls, blocks: DataFrame, n_shards: int, width: int) -> "CountTable":
        """Sum the count blocks from `partition_by_shard` across all batches and store the result."""

        def merge_shard(shard_blocks: pa.Table) -> pa.Table:
            return _merge_count_blocks(shard_blocks, width)

        merged = blocks.groupBy("shard").applyInArrow(merge_shard, _SHARD_SCHEMA)
        spectrum_sums = {
            f"n{n}": F.sum(F.get("spectrum", n)) for n in range(1, _SPECTRUM_SIZE + 1)
        }
        shards = BucketedTable(
            merged, "counts", "shard", n_shards, total=F.sum("total"), **spectrum_sums
        )
        return cls(shards, n_shards, width)

    @property
    def total(self) -> int:
        """The sum of all primary counts."""
        return self.shards["total"] or 0

    @property
    def spectrum(self) -> list[int]:
        """The number of keys with a primary count of 1, 2, 3, 4, and 5 or more."""
        return [self.shards[f"n{n}"] or 0 for n in range(1, _SPECTRUM_SIZE + 1)]

    def receipts(self) -> DataFrame:
        """Return a response per input block. One batch gets each key's primary count, the rest zero."""
        return self.shards.frame.select("shard", F.inline("receipts"))

    def look_up(self, blocks: DataFrame, n_batches: int) -> DataFrame:
        """Look up counts for the key blocks of about ``n_batches`` batches. Missing keys get zeros.

        The table is not shuffled, unless it is so small that a few tasks would receive all the
        keys. In that case its shards are replicated.
        """
        width = self.width
        shards = self.shards.frame.select("shard", "keys", "counts")
        group_cols = ["shard"]
        n_replicas = math.ceil(n_batches / (_BATCHES_PER_REPLICA * self.n_shards))
        if n_replicas > 1:
            shards = shards.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            blocks = blocks.withColumn(
                "copy", F.pmod(F.hash("batch"), F.lit(n_replicas))
            )
            group_cols.append("copy")

        def build_responses(shard: pa.Table, requests: pa.Table) -> pa.Table:
            return _lookup_counts(shard, requests, width)

        return (
            shards.groupBy(*group_cols)
            .cogroup(blocks.groupBy(*group_cols))
            .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        )


def partition_by_shard(
    batch_id: int, n_shards: int, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.Table:
    """Partition a batch's sorted distinct ``keys`` by shard. ``counts`` has one column per key."""
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = np.append(shard_starts, len(keys))
    blocks = {
        "shard": shards[shard_starts],
        "batch": np.full(len(shard_starts), batch_id),
        "keys": _pack_keys(keys, offsets),
    }
    if counts is not None:
        blocks["counts"] = [
            _pack_counts(counts[:, start:end]) for start, end in pairwise(offsets)
        ]
    return pa.table(blocks)


def counts_from_responses(responses: pa.Table, width: int) -> np.ndarray:
    """Decode one column of counts per key a batch sent, in the narrowest signed type that fits."""
    return _unpack_counts(responses.sort_by("shard"), width)


def _merge_count_blocks(blocks: pa.Table, width: int) -> pa.Table:
    input_keys = _unpack_keys(blocks)
    offsets = np.cumsum([0, *map(len, input_keys)])
    input_keys = np.concatenate(input_keys)
    input_counts = _unpack_counts(blocks, width)
    keys, first_indices, slots = np.unique(
        input_keys, return_index=True, return_inverse=True
    )
    counts = np.zeros((width, len(keys)), np.int64)
    for sums, partial_counts in zip(counts, input_counts):
        np.add.at(sums, slots, partial_counts.astype(np.int64))
    receipt_counts = np.zeros(len(slots), np.int64)
    receipt_counts[first_indices] = counts[0]
    receipts = {
        "batch": blocks["batch"].to_numpy(),
        "counts": compress_blocks(receipt_counts, offsets),
    }
    del input_keys, input_counts, first_indices, slots, receipt_counts
    spectrum = np.bincount(
        counts[0].clip(max=_SPECTRUM_SIZE), minlength=_SPECTRUM_SIZE + 1
    )
    return pa.table(
        {
            "shard": blocks["shard"][:1],
            "keys": _pack_keys(keys, np.array([0, len(keys)])),
            "counts": [_pack_counts(counts)],
            "total": [counts[0].sum()],
            "spectrum": [spectrum],
            "receipts": to_list_array(np.zeros(len(blocks)), 1, receipts),
        }
    )


def _lookup_counts(shard: pa.Table, requests: pa.Table, width: int) -> pa.Table:
    shard_keys = np.zeros(1, np.uint64)
    counts = np.zeros((width, 1), np.int64)
    if len(shard):
        shard_keys = _unpack_keys(shard)[0]
        counts = _unpack_counts(shard, width)
    results = []
    for keys in _unpack_keys(requests):
        indices = np.searchsorted(shard_keys[:-1], keys)
        results.append(
            _pack_counts(counts.take(indices, axis=1) * (shard_keys[indices] == keys))
        )
    return requests.select(["shard", "batch"]).append_column(
        "counts", pa.array(results, pa.binary())
    )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return compress_blocks(deltas, offsets)


def _unpack_keys(blocks: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(deltas.view(np.uint64))
        for deltas in decompress_blocks(blocks["keys"])
    ]


def _pack_counts(counts: np.ndarray) -> bytes:
    return compress_blocks(
        counts.astype(np.int64, copy=False).ravel(), np.array([0, counts.size])
    )[0].as_py()


def _unpack_counts(blocks: pa.Table, width: int) -> np.ndarray:
    parts = (
        counts.reshape(width, -1) for counts in decompress_blocks(blocks["counts"])
    )
    return np.hstack(
        [part.astype(np.min_scalar_type(-part.max() - 1)) for part in parts]
    )
