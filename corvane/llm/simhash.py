"""Near-duplicate detection using SimHash, with exact fingerprint comparison.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared (XOR and bit count)
only if their popcounts differ by at most the radius. To prune more pairs, popcounts are computed
per fingerprint segment: the sum of the per-segment differences is a lower bound on the Hamming
distance. Larger corpora use more segments, which keeps the tiles small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corvane.llm.support.batches import (
    Fields,
    get_batch_bytes,
    apply_text_udf,
    temp_column_name,
)
from corvane.llm.support.components import (
    EDGE_SCHEMA,
    build_star_edges,
    with_components,
)
from corvane.llm.support.words import WHITESPACE, byte_mask, split_words
from corvane.operators.skew import skew_aware_join
from corvane.workspace import Stored

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# Replicating a fingerprint to one more tile costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 300
_MAX_SEGMENTS = 21


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row. The fingerprint is a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. Each run of ``shingle`` consecutive
    words, or all words if there are fewer, is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if over half of those hashes have it, so a text without words gets 0.

    Rows are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id``
    is the smallest id in the connected component. Rows with null or duplicate ids are connected
    like any others. A component with only null ids has a null ``component_id``.
    """
    components = _assign_duplicate_groups(
        docs, F.col("doc_id"), shingle, radius, tile_rows
    )
    return components.selectExpr(
        "name AS doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by `find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("is_last"),
        F.zeroifnull("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("content"),
    )
    components = _assign_duplicate_groups(docs, row_key, shingle, radius, tile_rows)
    # A plain string key lets the window and the join share a single shuffle of the texts.
    key_col = temp_column_name()
    rank_col = temp_column_name()
    canonical = components.filter("name = component_id")
    canonical_keys = canonical.select(
        F.col("name").cast("string").alias(key_col)
    ).distinct()
    keyed = docs.withColumn(key_col, row_key.cast("string"))
    # Filtering on row_number lets Spark drop duplicates both before and after the shuffle.
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = split_words(pc.ascii_lower(texts))
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = ~byte_mask(words.data, WHITESPACE)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))

    is_short = (words.counts > 0) & (words.counts < shingle)
    shingle_starts = np.sort(
        np.append(words.window_starts(shingle), words.firsts[:-1][is_short])
    )
    text_indices = words.owners[shingle_starts]
    shingle_ends = np.minimum(shingle_starts + shingle, words.firsts[text_indices + 1])
    byte_starts = offsets[shingle_starts]
    byte_ends = offsets[shingle_ends] - 1
    hashes = np.empty(len(shingle_starts), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(byte_starts[batch_slice].tolist(), byte_ends[batch_slice].tolist())
        hashes[batch_slice] = [
            xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans
        ]

    n_shingles = np.bincount(text_indices, minlength=len(texts))
    nonempty_rows = np.flatnonzero(n_shingles)
    bounds = np.searchsorted(text_indices, nonempty_rows)
    result = np.zeros(len(texts), np.uint64)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            bit_counts = np.add.reduceat(values >> bit & 1, bounds, dtype=np.int32)
            result[
                nonempty_rows[bit_counts > n_shingles[nonempty_rows] // 2]
            ] |= np.uint64(1 << 8 * byte_index + bit)
    return result.view(np.int64)


def link_similar_fingerprints(nodes: Stored, radius: int, tile_rows: int) -> DataFrame:
    """Return (node, root) edges connecting all distinct ``node`` values within ``radius`` bits."""
    grid = _Grid.cheapest(nodes.rows, radius)
    node_cells = Stored(
        nodes.frame.withColumn("cell", grid.cell(F.col("node"))), "cells"
    )
    cells = node_cells.frame.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_parts")
    )
    with_part_counts = skew_aware_join(
        node_cells, Stored(cells, "cells").frame, ["cell"]
    )
    by_tile = with_part_counts.groupBy(
        "cell", F.pmod(F.xxhash64("node"), F.col("n_parts")).alias("part")
    )
    tiles = Stored(by_tile.agg(F.collect_list("node").alias("hosts")), "tiles").frame
    node_cells.release()

    probe_tiles = tiles.select(
        "*", F.explode(F.lit(grid.steps(radius))).alias("step")
    ).selectExpr("cell + step AS cell", "step", "part AS guest_part", "hosts AS guests")
    candidates = probe_tiles.join(tiles.drop("hosts"), "cell").filter(
        "step > 0 OR guest_part <= part"
    )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = candidates.repartition(n_partitions, "cell", "part").join(
        tiles, ["cell", "part"]
    )
    return tile_pairs.select("guests", "hosts").mapInArrow(
        partial(_compare_tiles, radius), EDGE_SCHEMA
    )


def _assign_duplicate_groups(
    docs: DataFrame, name: Column, shingle: int, radius: int, tile_rows: int
) -> DataFrame:
    if shingle < 1 or radius < 0 or tile_rows < 1:
        raise ValueError("Need shingle >= 1, radius >= 0 and tile_rows >= 1")

    def compute_fingerprints(texts: pa.Array) -> Fields:
        return {"node": fingerprints(texts, shingle)}

    node = apply_text_udf(
        "text", compute_fingerprints, "node long", get_batch_bytes(docs.sparkSession)
    )["node"]
    doc_fingerprints = Stored(
        docs.select(name.alias("name"), node.alias("node")), "fingerprints"
    )
    nodes = Stored(doc_fingerprints.frame.select("node").distinct(), "fingerprints")
    components = with_components(
        doc_fingerprints, link_similar_fingerprints(nodes, radius, tile_rows), "name"
    )
    doc_fingerprints.release()
    nodes.release()
    return components


def _compare_tiles(
    radius: int, arriving: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_pairs in arriving:
        for left_tile, right_tile in zip(
            *(column.to_numpy(zero_copy_only=False) for column in tile_pairs.columns)
        ):
            distances = np.bitwise_count(
                (left_tile[:, None] ^ right_tile).view(np.uint64)
            )
            if distances.min() <= radius:
                left_indices, right_indices = np.divmod(
                    np.flatnonzero(distances <= radius), len(right_tile)
                )
                edges = pa.record_batch(
                    build_star_edges(left_tile[left_indices], right_tile[right_indices])
                )
                if len(edges):
                    yield edges


@dataclass(frozen=True)
class _Grid:
    """A grid over fingerprints. Each cell id is a mixed-radix number of per-segment popcounts."""

    n_segments: int

    @classmethod
    def cheapest(cls, n_fingerprints: int, radius: int) -> "_Grid":
        """Choose the grid by estimated cost. More segments mean smaller cells but more neighbors."""
        grids = map(cls, range(1, _MAX_SEGMENTS + 1))
        for grid, finer_grid in pairwise(grids):
            if grid._cost(n_fingerprints, radius) <= finer_grid._cost(
                n_fingerprints, radius
            ):
                return grid
        return cls(_MAX_SEGMENTS)

    def cell(self, fingerprint: Column) -> Column:
        cell_id = F.lit(0).cast("long")
        for start, width, stride in self._segments():
            segment = F.shiftrightunsigned(
                F.shiftleft(fingerprint, start), _FINGERPRINT_BITS - width
            )
            cell_id += F.bit_count(segment).cast("long") * stride
        return cell_id

    def steps(self, radius: int) -> list[int]:
        """Return the id offsets from a cell to itself and to each later cell within the radius."""
        deltas = [sign * stride for *_, stride in self._segments() for sign in (1, -1)]
        offsets = {0}
        for _ in range(min(radius, _FINGERPRINT_BITS)):
            offsets |= {offset + delta for offset in offsets for delta in deltas}
        return sorted(offset for offset in offsets if offset >= 0)

    def _segments(self) -> Iterator[tuple[int, int, int]]:
        """Yield each segment's start bit, width and stride (its place value in the cell id)."""
        stride = 1
        bounds = (
            _FINGERPRINT_BITS * n // self.n_segments for n in range(self.n_segments + 1)
        )
        for start, end in pairwise(bounds):
            yield start, end - start, stride
            stride *= end - start + 1

    def _cost(self, n_fingerprints: int, radius: int) -> float:
        collision_prob = math.prod(
            math.comb(2 * n, n) / 4**n for _, n, _ in self._segments()
        )
        return len(self.steps(radius)) * (
            n_fingerprints * collision_prob + _COMPARISONS_PER_COPY
        )
