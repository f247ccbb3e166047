"""Near-duplicate vector detection using collision-counting LSH (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide on a projection if one falls in the window centred on the other. Cosine similarity is
computed for pairs that reach a minimum collision count, set to the highest value that still meets
the target recall at the similarity threshold.

Windows cover a fixed fraction of a projection, so collision counting alone would be quadratic.
Large groups are therefore first bucketed by the signs of additional projections, using as many hash
tables as the recall requires (column ``deal`` is the hash table and ``cell`` is the bucket).
Buckets are compared in tiles, and vector pairs are never materialized as rows.

Bucketing cannot split a group of duplicates. Exact duplicates are therefore collapsed into one
vector, and the edges within a dense cluster of near duplicates (column ``crowd``) are counted from
its size; only edges leaving the cluster are searched.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.components import (
    EDGE_SCHEMA,
    build_star_edges,
    with_components,
)
from corvane.llm.support.crowds import NO_CLUSTER, Crowds, normalize_embeddings
from corvane.operators.skew import skew_aware_join
from corvane.workspace import Stored

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW = 1.5
_MAX_SIGN_BITS = 30
# Below this many tiles, comparing near duplicates is faster than handling them as a dense cluster.
_MIN_CLUSTER_TILES = 4

_GROUP_KEYS = ["group", "dimensions"]
_BUCKET_KEYS = [*_GROUP_KEYS, "deal", "cell"]


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Settings for finding pairs with a cosine similarity of at least ``threshold``.

    Each such pair is found with probability at least ``recall``. A task compares two tiles of
    about ``tile_rows`` vectors at a time.
    """

    threshold: float = 0.93
    recall: float = 0.999
    n_lines: int = 48
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                f"The threshold and the recall must lie between 0 and 1: {self}"
            )
        if not (0 < self.n_lines < 256 and 0 < self.tile_rows <= 8192):
            raise ValueError(f"Need 1 to 255 lines and 1 to 8192 rows per tile: {self}")

    @property
    def _loss(self) -> float:
        """The false negative rate allowed in each stage: bucketing and collision counting."""
        return (1 - self.recall) / 2

    @property
    def half_width(self) -> float:
        return _WINDOW * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The minimum collision count for a candidate pair.

        The count is binomial for a pair at the threshold; more similar pairs collide more often.
        """
        n = self.n_lines
        p = math.erf(_WINDOW / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self._loss for probability in cdf)

    def n_deals(self, sign_bits: int) -> int:
        """Return the number of ``sign_bits``-bit hash tables needed to meet the target recall."""
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** sign_bits
        return (
            math.ceil(math.log(self._loss) / math.log1p(-p_same_bucket))
            if sign_bits
            else 1
        )

    def directions(self, stream_id: int, dimensions: int, n: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, n)
        )

    def cells(self, unit_vectors: np.ndarray, sign_bits: int) -> np.ndarray:
        """Return each vector's bucket in every hash table."""
        n_tables = self.n_deals(sign_bits)
        signs = (
            unit_vectors
            @ self.directions(0, unit_vectors.shape[1], n_tables * sign_bits)
            > 0
        )
        return signs.reshape(len(unit_vectors), n_tables, sign_bits) @ (
            1 << np.arange(sign_bits)
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count, for each pair, the projections where the target falls in the query's window."""
        directions = self.directions(1, queries.shape[1], self.n_lines)
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        ranks = np.empty(len(targets), np.uint16)
        for query_proj, target_proj in zip(
            (queries @ directions).T, (targets @ directions).T
        ):
            order = np.argsort(target_proj)
            ranks[order] = np.arange(len(target_proj))
            bounds = [query_proj - self.half_width, query_proj + self.half_width]
            start, end = np.searchsorted(target_proj[order], bounds).astype(np.uint16)[
                :, :, None
            ]
            # Unsigned subtraction wraps ranks before the window around to large values.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def find_duplicate_vectors(
    vectors: DataFrame,
    config: SimilaritySearchConfig = SimilaritySearchConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Rows are compared if they have the same non-null value in column ``within`` (None compares all
    rows) and their vectors have the same length. Null, empty and zero vectors, and those with a
    null or non-finite element, never match. Cosine similarity is computed exactly in double
    precision, and identical vectors always match.

    ``n_links`` is the number of other rows matched directly, ``component_id`` is the smallest id in
    the connected component, and ``kept`` is true if that is the row's own id. Rows with duplicate
    ids are treated as separate vectors. A null id is never kept, and is used as the component id
    only if the component has no other id.
    """
    group_key = F.col(within) if within else F.lit(0)
    keyed_df = vectors.select("vec_id", "embedding", group_key.alias("group"))
    is_valid = F.isnotnull("group") & _is_valid_vector(F.col("embedding"))
    hashes = F.xxhash64("group", "embedding"), F.xxhash64(
        F.lit(1), "embedding", "group"
    )
    digest = F.struct(*(value.alias(f"hash_{i}") for i, value in enumerate(hashes)))
    valid_df = keyed_df.filter(is_valid).withColumn("digest", digest)

    id_digests = Stored(valid_df.select("vec_id", "digest"), "vectors")
    deduped_df = valid_df.groupBy(
        "digest", "group", F.size("embedding").alias("dimensions")
    ).agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = Stored(
        deduped_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    edges = Stored.result_of(
        vectors.sparkSession, lambda: _links(nodes, config), "links"
    )
    exact_matches_df = nodes.frame.select(
        "node", "digest", (F.col("copies") - 1).alias("n_links")
    )
    degrees_df = (
        exact_matches_df.unionByName(edges.frame.drop("root"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("digest").alias("digest"), F.sum("n_links").alias("n_links"))
    )
    degrees = Stored(degrees_df, "degrees")
    members = Stored(
        skew_aware_join(id_digests, degrees.frame, ["digest"]).drop("digest"), "members"
    )
    components_df = with_components(
        members, edges.frame.filter("root IS NOT NULL"), "vec_id"
    )
    for intermediate in (id_digests, nodes, edges, degrees, members):
        intermediate.release()
    invalid_df = keyed_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return (
        components_df.select(*invalid_df.columns)
        .unionByName(invalid_df)
        .withColumn("kept", is_kept)
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the largest magnitude detects both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = ~F.exists(vector, lambda x: x.isNull())
    return F.coalesce(has_no_nulls & (max_abs > 0) & (max_abs < math.inf), F.lit(False))


def _links(nodes: Stored, config: SimilaritySearchConfig) -> DataFrame:
    """Return (node, root, n_links): edges spanning each component, with partial node degrees."""

    @F.arrow_udf("array<long>")
    def assign_buckets(embeddings: pa.Array, sign_bits: pa.Array) -> pa.Array:
        shapes = np.column_stack([embeddings.value_lengths(), sign_bits])
        result = np.empty(len(embeddings), object)
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            unit_vectors = normalize_embeddings(embeddings.take(indices))
            for i, buckets in zip(indices, config.cells(unit_vectors, int(shape[1]))):
                result[i] = buckets
        return pa.array(result, pa.list_(pa.int64()))

    clusters = Crowds.find(
        nodes, config.threshold, _MIN_CLUSTER_TILES * config.tile_rows
    )
    sign_bits_df = nodes.frame.groupBy(*_GROUP_KEYS).agg(
        _choose_sign_bits(F.count("*"), config).alias("sign_bits")
    )
    with_bits_df = skew_aware_join(
        nodes, Stored(sign_bits_df, "groups").frame, _GROUP_KEYS
    )
    clustered_df = with_bits_df.withColumn("crowd", clusters.number("embedding"))
    bucket_cols = F.posexplode(assign_buckets("embedding", "sign_bits")).alias(
        "deal", "cell"
    )
    bucketed = Stored(
        clustered_df.select(
            "node", "copies", "crowd", *_GROUP_KEYS, "sign_bits", bucket_cols
        ),
        "cells",
    )

    assignments_df = _meetings(bucketed, config.tile_rows)
    tile_vectors_df = assignments_df.join(
        nodes.frame.select("node", "embedding"), "node"
    )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    n_partitions = int(
        tile_vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_pairs = tile_vectors_df.repartition(
        n_partitions, *_BUCKET_KEYS, "low", "high"
    ).groupBy(*_BUCKET_KEYS, "low", "high")
    edges_df = tile_pairs.applyInArrow(
        lambda rows: _compare_tiles(config, rows), f"{EDGE_SCHEMA}, n_links long"
    )
    return (
        edges_df.unionByName(_dense_cluster_edges(bucketed.frame))
        if clusters.centres
        else edges_df
    )


def _meetings(placed: Stored, tile_rows: int) -> DataFrame:
    """Assign each vector a ``tile`` and emit one row per tile pair (low, high) that includes it.

    A bucket's last tiles are reserved for its largest dense cluster, and are paired only with the
    other ``n_open`` tiles.
    """
    cluster_size = F.when(F.col("crowd") != NO_CLUSTER, F.struct("count", "crowd"))
    bucket_sizes_df = (
        placed.frame.groupBy(*_BUCKET_KEYS, "crowd")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(F.sum("count").alias("n"), F.max(cluster_size).alias("main"))
    )
    tile_counts_df = bucket_sizes_df.filter("n > 1").selectExpr(
        *_BUCKET_KEYS,
        "main.crowd AS main_crowd",
        f"ceil(main.count / {tile_rows}) AS n_crowded",
        f"ceil((n - zeroifnull(main.count)) / {tile_rows}) AS n_open",
    )
    joined_df = skew_aware_join(
        placed, Stored(tile_counts_df.filter("n_open > 0"), "cells").frame, _BUCKET_KEYS
    )
    tile_expr = "if(crowd = main_crowd, n_open + pmod(hash(node), n_crowded), pmod(hash(node), n_open))"
    n_pairs_expr = "if(crowd != main_crowd, n_open + n_crowded, n_open)"
    exploded_df = joined_df.selectExpr(
        "*",
        f"{tile_expr} AS tile",
        f"explode(sequence(0, {n_pairs_expr} - 1)) AS other",
    )
    return exploded_df.selectExpr(
        *placed.frame.columns,
        "tile",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )


def _dense_cluster_edges(placed: DataFrame) -> DataFrame:
    """Return (node, root, n_links) for the edges within each group's dense clusters."""
    cluster_keys = [*_GROUP_KEYS, "crowd"]
    members = Stored(placed.filter(f"deal = 0 AND crowd != {NO_CLUSTER}"), "crowds")
    cluster_stats_df = members.frame.groupBy(*cluster_keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    joined_df = skew_aware_join(
        members, Stored(cluster_stats_df, "crowds").frame, cluster_keys
    )
    return joined_df.selectExpr(
        "node", "nullif(root, node) AS root", "size - copies AS n_links"
    )


def _choose_sign_bits(n_vectors: Column, config: SimilaritySearchConfig) -> Column:
    """Choose the number of sign bits with the lowest estimated cost.

    Per hash table, a vector costs its bucket size in comparisons, plus about one tile's worth of
    comparisons to shuffle.
    """
    candidates = [
        F.struct(
            (config.n_deals(bits) * (n_vectors / 2**bits + config.tile_rows)).alias(
                "cost"
            ),
            F.lit(bits).alias("bits"),
        )
        for bits in range(_MAX_SIGN_BITS + 1)
    ]
    return F.array_min(F.array(*candidates))["bits"]


def _compare_tiles(config: SimilaritySearchConfig, rows: pa.Table) -> pa.Table:
    """Find similarity edges between two tiles of a bucket, or within a single tile."""
    table_index, sign_bits, low, high = (
        rows[c][0].as_py() for c in ("deal", "sign_bits", "low", "high")
    )
    nodes, copies, clusters, tiles = (
        rows[c].to_numpy() for c in ("node", "copies", "crowd", "tile")
    )
    unit_vectors = normalize_embeddings(rows["embedding"].combine_chunks())
    queries = np.flatnonzero(tiles == low)
    targets = np.flatnonzero(tiles == high)

    is_candidate = (
        config.collisions(unit_vectors[queries], unit_vectors[targets])
        >= config.min_collisions
    )
    is_candidate = np.triu(is_candidate, 1) if low == high else is_candidate
    query_mask = is_candidate.any(axis=1)
    target_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    targets = targets[target_mask]
    is_match = is_candidate[query_mask][:, target_mask] & (
        unit_vectors[queries] @ unit_vectors[targets].T >= config.threshold
    )
    is_match &= (clusters[queries, None] != clusters[targets]) | (
        clusters[targets] == NO_CLUSTER
    )
    # Count a pair only in the first hash table where it shares a bucket.
    for buckets in config.cells(unit_vectors, sign_bits).T[:table_index]:
        is_match &= buckets[queries, None] != buckets[targets]

    left, right = np.nonzero(is_match)
    star_edges = build_star_edges(queries[left], targets[right])
    roots = np.full(len(nodes), -1)
    n_links = np.zeros(len(nodes), np.int64)
    roots[star_edges["node"]] = star_edges["root"]
    n_links[queries] += is_match @ copies[targets]
    n_links[targets] += copies[queries] @ is_match
    edges = {
        "node": nodes,
        "root": pa.array(nodes[roots], mask=roots < 0),
        "n_links": n_links,
    }
    return pa.table(edges).filter(n_links > 0)
