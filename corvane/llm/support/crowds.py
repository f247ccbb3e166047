"""Detect large, dense vector clusters whose members can skip pairwise comparison.

Vectors within half the threshold angle of a centroid are within the full angle of each other.
Centroids are estimated from a bounded sample, as in hot key detection. Vectors in a cluster that
the sample misses are compared as usual.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corvane.workspace import Stored

NO_CLUSTER = -1

_SAMPLE_ROWS = 2_048
_MIN_SAMPLED_ROWS = 4
# Safety margin, well above the rounding error of a cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit centroids by dimension. All pairs in a cluster have cosine similarity >= ``threshold``."""

    centres: dict[int, list[np.ndarray]]
    threshold: float

    @classmethod
    def find(cls, vectors: Stored, threshold: float, min_rows: int) -> "Crowds":
        """Find clusters of about ``min_rows`` or more among distinct (digest, embedding) rows."""
        if vectors.rows < min_rows:
            return cls({}, threshold)
        stride = math.ceil(vectors.rows / _SAMPLE_ROWS)
        sampled_df = vectors.frame.filter(
            F.pmod(F.xxhash64("digest"), stride) == 0
        ).orderBy("digest")
        sample = (
            sampled_df.limit(2 * _SAMPLE_ROWS)
            .select("embedding")
            .toArrow()[0]
            .combine_chunks()
        )
        dims = sample.value_lengths().to_numpy()
        min_samples = max(min_rows / stride, _MIN_SAMPLED_ROWS)
        centroids_by_dim = {
            int(dim): _find_centroids(
                normalize_embeddings(sample.filter(dims == dim)), threshold, min_samples
            )
            for dim in np.unique(dims)
        }
        return cls(
            {
                dim: centroids
                for dim, centroids in centroids_by_dim.items()
                if centroids
            },
            threshold,
        )

    def number(self, column: str) -> Column:
        """Return the id of each vector's first matching cluster of its dimension, or `NO_CLUSTER`."""
        centroids_by_dim = self.centres
        min_similarity = math.cos(math.acos(self.threshold) / 2) + _MARGIN

        @F.arrow_udf("int")
        def assign_cluster(embeddings: pa.Array) -> pa.Array:
            dims = embeddings.value_lengths().to_numpy()
            cluster_ids = np.full(len(embeddings), NO_CLUSTER, np.int32)
            for dim in centroids_by_dim.keys() & set(dims.tolist()):
                unit_vectors = normalize_embeddings(embeddings.filter(dims == dim))
                is_member = (
                    unit_vectors @ np.transpose(centroids_by_dim[dim]) >= min_similarity
                )
                first_matches = np.where(
                    is_member.any(axis=1), is_member.argmax(axis=1), NO_CLUSTER
                )
                cluster_ids[dims == dim] = first_matches
            return pa.array(cluster_ids)

        return assign_cluster(column) if centroids_by_dim else F.lit(NO_CLUSTER)


def normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale first so that squaring extreme components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_centroids(
    unit_vectors: np.ndarray, threshold: float, min_samples: float
) -> list[np.ndarray]:
    """Return unit centroids of neighbourhoods with at least ``min_samples`` vectors, largest first."""
    is_close = unit_vectors @ unit_vectors.T >= threshold
    counts, centroids = is_close.sum(axis=1), []
    while counts.max() >= min_samples:
        members = np.flatnonzero(is_close[counts.argmax()])
        vector_sum = unit_vectors[members].sum(axis=0)
        centroids.append(vector_sum / np.linalg.norm(vector_sum))
        counts -= is_close[:, members].sum(axis=1)
        is_close[:, members] = False
    return centroids
