"""Compute ``sum(value)`` or ``min(value) OVER (PARTITION BY key)`` with one or more keys per word.

With one Spark row per key, the shuffles would be many times the size of the corpus. Keys are
instead shuffled in compressed blocks, at six to eight bytes each:

1. Each batch of texts pre-aggregates its entries by key and sends a request block to each shard.
2. Each shard aggregates its requests and responds to each with values in order, omitting the keys.
3. Each batch is cogrouped with its responses and computes its results.

The shard count matches the batch count, so the number of keys in each stays roughly constant as
the corpus grows. A hot key that occurs in every text is sent to its shard only once per batch.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64
from zstandard import ZstdCompressor, ZstdDecompressor

from corvane.llm.support.batches import (
    ROW_BYTES,
    Fields,
    arrow_struct_type,
    to_struct_array,
    get_batch_bytes,
    rebatch_by_text_size,
    sanitize_utf8,
)
from corvane.llm.support.words import concat_texts

_REQUEST_SCHEMA = "shard long, sender long, keys binary, values binary"
_RESPONSE_SCHEMA = "shard long, sender long, changes binary"


class BatchEntries(NamedTuple):
    """A batch's unsigned keys and their values. ``routes`` holds extra hash bits for sharding."""

    keys: np.ndarray
    routes: np.ndarray
    values: np.ndarray


class BatchView(Protocol):
    """An operator's view of one batch, built from its texts and one integer per text."""

    def entries(self) -> BatchEntries:
        """Return the entries to aggregate and fetch totals for. Keys may repeat."""

    def results(self, totals: np.ndarray, slots: np.ndarray) -> Fields:
        """Compute each text's output fields, where ``totals[slots[i]]`` is entry ``i``'s total."""


def with_corpus_totals(
    docs: DataFrame,
    number_col: Column,
    view_factory: Callable[[pa.Array, np.ndarray], BatchView],
    reducer: np.ufunc,
    result_schema: str,
) -> DataFrame:
    """Replace ``text`` with the ``result_schema`` columns, computed from corpus-wide aggregates.

    ``view_factory`` receives a batch's texts and their ``number_col`` values, which must be non-null.

    ``docs`` is scanned more than once and must produce the same partitions each time, as a table
    does. Otherwise the job fails rather than returning incorrect rows.
    """
    spark = docs.sparkSession
    result_type = arrow_struct_type(result_schema)
    batch_bytes = get_batch_bytes(spark)
    passthrough = F.struct("*").dropFields("text", *result_type.names)
    input_df = docs.select(
        sanitize_utf8("text").alias("text"),
        number_col.cast("long").alias("number"),
        passthrough.alias("row"),
    )
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / batch_bytes)

    def pre_aggregate(
        batch: pa.RecordBatch,
    ) -> tuple[BatchView, _PartialAggregate, np.ndarray]:
        view = view_factory(batch["text"], batch["number"].to_numpy())
        keys, routes, values = view.entries()
        aggregate = _PartialAggregate(keys, values, reducer)
        distinct_routes = np.empty(len(aggregate.keys), routes.dtype)
        distinct_routes[aggregate.slots] = routes
        shards = distinct_routes % np.uint32(n_shards)
        return view, aggregate, shards.astype(np.min_scalar_type(n_shards))

    def build_requests(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in _assign_batch_ids(
            rebatch_by_text_size(input_batches, batch_bytes)
        ):
            yield from _build_shard_requests(
                batch_id, *pre_aggregate(batch)[1:]
            ).to_batches()

    def build_responses(requests: pa.Table) -> pa.Table:
        return _build_shard_responses(requests, reducer)

    def serialize_batches(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in _assign_batch_ids(
            rebatch_by_text_size(input_batches, batch_bytes)
        ):
            yield pa.record_batch(
                {"sender": [batch_id], "batch": [_compress_batch(batch)]}
            )

    def compute_results(serialized: pa.Table, responses: pa.Table) -> pa.Table:
        require_deterministic_scan(len(serialized) == 1)
        batch = pa.ipc.open_stream(serialized["batch"][0].as_buffer()).read_next_batch()
        view, aggregate, shards = pre_aggregate(batch)
        totals = aggregate.totals(shards, responses)
        slots = aggregate.slots
        del aggregate
        results = to_struct_array(view.results(totals, slots), result_type)
        return pa.table({"row": batch["row"], "found": results})

    sorted_df = input_df.sortWithinPartitions("number", "text")
    requests_by_shard = sorted_df.mapInArrow(build_requests, _REQUEST_SCHEMA).groupBy(
        "shard"
    )
    responses_by_batch = requests_by_shard.applyInArrow(
        build_responses, _RESPONSE_SCHEMA
    ).groupBy("sender")
    batches = sorted_df.mapInArrow(
        serialize_batches, "sender long, batch binary"
    ).groupBy("sender")
    schema = input_df.select(
        "row", F.lit(None).cast(f"struct<{result_schema}>").alias("found")
    ).schema
    return (
        batches.cogroup(responses_by_batch)
        .applyInArrow(compute_results, schema)
        .select("row.*", "found.*")
    )


class _PartialAggregate:
    """Sorted distinct ``keys`` and their aggregated ``values``; ``slots`` maps entries to keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, reducer: np.ufunc) -> None:
        order = np.argsort(keys)
        keys = keys[order]
        is_new_key = np.ones(len(keys), bool)
        is_new_key[1:] = keys[1:] != keys[:-1]
        first_indices = np.flatnonzero(is_new_key)
        duplicate_indices = np.flatnonzero(~is_new_key)
        self.keys = keys = keys.take(first_indices)
        values = values.take(order)
        slots = np.cumsum(is_new_key, dtype=np.int32) - 1
        self.values = values.take(first_indices).astype(np.int64, copy=False)
        reducer.at(
            self.values,
            slots.take(duplicate_indices),
            values.take(duplicate_indices).astype(np.int64),
        )
        self.slots = np.empty_like(slots)
        self.slots[order] = slots

    def totals(self, shards: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Reconstruct each key's corpus-wide aggregate from the shard responses."""
        deltas = decompress_blocks(responses.sort_by("shard")["changes"])
        require_deterministic_scan(sum(map(len, deltas)) == len(self.keys))
        totals = self.values.copy()
        if deltas:
            totals[np.argsort(shards, kind="stable")] ^= np.concatenate(deltas)
        return totals


def _build_shard_requests(
    batch_id: int, aggregate: _PartialAggregate, shards: np.ndarray
) -> pa.Table:
    """Partition a batch's keys and values into one compressed block per non-empty shard."""
    order = np.argsort(shards, kind="stable")
    keys = aggregate.keys[order]
    shards = shards[order]
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = np.append(shard_starts, len(keys))
    key_deltas = np.diff(keys, prepend=np.uint64(0))
    key_deltas[shard_starts] = keys[shard_starts]
    return pa.table(
        {
            "shard": shards[shard_starts].astype(np.int64),
            "sender": np.full(len(shard_starts), batch_id),
            "keys": compress_blocks(key_deltas, offsets),
            "values": compress_blocks(aggregate.values[order], offsets),
        }
    )


def _build_shard_responses(requests: pa.Table, reducer: np.ufunc) -> pa.Table:
    """Aggregate one shard's requests and return the totals XORed with each request's values.

    Most keys occur in only one batch, so these deltas are mostly zero.
    """
    key_deltas = decompress_blocks(requests["keys"])
    offsets = np.cumsum([0, *map(len, key_deltas)])
    partial_values = np.concatenate(decompress_blocks(requests["values"]))
    keys = np.concatenate([np.cumsum(block.view(np.uint64)) for block in key_deltas])
    del key_deltas
    aggregate = _PartialAggregate(keys, partial_values, reducer)
    value_deltas = compress_blocks(
        aggregate.values[aggregate.slots] ^ partial_values, offsets
    )
    return requests.select(["shard", "sender"]).append_column("changes", value_deltas)


def _assign_batch_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Hash each batch's position and content into an id, so it cannot get another's responses."""
    for position, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        digest = xxh3_64(seed=position)
        for part in (*concat_texts(batch["text"]), batch["number"].to_numpy()):
            digest.update(part)
        yield digest.intdigest() >> 1, batch


def require_deterministic_scan(scans_match: bool) -> None:
    """Raise RuntimeError if two scans of the documents do not match."""
    if not scans_match:
        raise RuntimeError(
            "The documents changed between two scans; write them to a table first"
        )


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def compress_blocks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split 64-bit values into blocks at ``offsets``, then byte-shuffle and compress each block."""
    compress = ZstdCompressor(1).compress
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    return pa.array(
        [compress(value_bytes[start:end].T.copy()) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def decompress_blocks(blocks: pa.ChunkedArray) -> list[np.ndarray]:
    """Decompress the output of `compress_blocks` into one int64 array per block."""
    decompress = ZstdDecompressor().decompress
    byte_blocks = (
        np.frombuffer(decompress(block), np.uint8) for block in blocks.to_numpy()
    )
    return [
        block.reshape(8, -1).T.copy().view(np.int64).ravel() for block in byte_blocks
    ]
