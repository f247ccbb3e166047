"""Task-local packing and similarity search for size-bounded blocks of sparse unit vectors.

Each vector's terms are sorted by descending document frequency. A posting's mass is the squared
norm of the vector up to and including that posting. A term and all more frequent terms therefore
contribute at most ``sqrt(mass_a * mass_b)`` to a dot product (Anastasiu and Karypis, 2014).
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corvane.operators.ordering import SCORE_DECIMALS

BLOCK_SCHEMA = "block long, terms string, vectors binary"
PAIR_SCHEMA = "doc_id long, partner long, score double"

# Upper bound on the contribution of a pair's skipped common terms, as a fraction of min_score.
_TAIL_FRACTION = 0.75
_SCORE_TOLERANCE = 1e-12
_MASS_TOLERANCE = 1e-8
# Maximum number of vectors and total postings per batch.
_BATCH_VECTORS = 32
_BATCH_POSTINGS = 8_192
# Number of products or partial sums held in memory at a time.
_BATCH_CELLS = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack_block(docs: pa.Table, terms: pa.Table) -> pa.Table:
    """Serialise a block's documents (block, doc_id, bag) and terms (term, df, idf) into one row."""
    terms = terms.sort_by([("df", "descending"), ("term", "ascending")])
    postings = pc.list_flatten(docs["bag"])
    sizes = pc.list_value_length(docs["bag"]).to_numpy()
    codes = pc.index_in(pc.struct_field(postings, "term"), terms["term"]).to_numpy()
    order = np.lexsort((codes, np.arange(len(sizes)).repeat(sizes)))
    codes, tf = codes[order], pc.struct_field(postings, "tf").to_numpy()[order]
    idf = terms["idf"].to_numpy()
    by_term = _index_keys(codes, _unit_weights(tf * idf[codes], sizes)[1]).argsort()
    downcast = [
        values.astype(np.min_scalar_type(values.max()))
        for values in (codes, tf, by_term)
    ]
    buffer = io.BytesIO()
    for values in (docs["doc_id"].to_numpy(), sizes, idf, *downcast):
        np.save(buffer, values)
    terms_str = " ".join(terms["term"].to_pylist())
    return pa.table(
        {
            "block": docs["block"][:1],
            "terms": [terms_str],
            "vectors": [buffer.getvalue()],
        }
    )


class VectorBlock:
    """A deserialised block. ``by_term`` orders its postings by term, then by descending mass."""

    def __init__(self, terms: str, vectors: bytes) -> None:
        buffer = io.BytesIO(vectors)
        self.ids, self.sizes, idf, codes, tf, self.by_term = (
            np.load(buffer) for _ in range(6)
        )
        self.terms = pc.split_pattern(terms, " ").values
        self.codes = codes.astype(np.intp)
        self.starts = np.append(0, self.sizes.cumsum())
        self.owners = np.arange(len(self.ids), dtype=np.int32).repeat(self.sizes)
        self.weights, self.masses = _unit_weights(tf * idf[self.codes], self.sizes)

    def prefixes(self, min_mass: float) -> np.ndarray:
        """Return the indices of postings with mass above ``min_mass``, in ``by_term`` order."""
        return self.by_term[(self.masses > min_mass).take(self.by_term)].astype(np.intp)


def find_top_k_pairs(
    left: VectorBlock, right: VectorBlock, k: int, min_score: float
) -> pa.RecordBatch:
    """Find the top ``k`` matches in the opposite block for each vector in either block.

    Pass the same block twice for a self-join.
    """
    pairs = [(left.ids[:0], right.ids[:0], np.empty(0))]
    n_new = 0
    code_map = pc.index_in(left.terms, right.terms).fill_null(-1).to_numpy()
    for batch, batch_rows, right_rows in _generate_candidates(
        left, right, code_map, min_score
    ):
        scores = _score_candidates(left, right, code_map, batch, batch_rows, right_rows)
        is_match = scores >= min_score - _SCORE_TOLERANCE
        left_ids = left.ids[batch][batch_rows[is_match]]
        right_ids = right.ids[right_rows[is_match]]
        scores = scores[is_match].clip(min_score, 1.0)
        pairs += [(left_ids, right_ids, scores), (right_ids, left_ids, scores)]
        n_new += len(scores)
        if n_new > _BATCH_CELLS:
            pairs, n_new = [_top_k_per_vector(pairs, k)], 0
    return pa.record_batch(
        list(_top_k_per_vector(pairs, k)), ["doc_id", "partner", "score"]
    )


def _generate_candidates(
    left: VectorBlock, right: VectorBlock, code_map: np.ndarray, min_score: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the pairs that could reach ``min_score``, one batch of left vectors at a time.

    Each item is (batch, row indices within the batch, row indices in ``right``). ``code_map`` maps
    each left term to its code in ``right``, or -1 if it is absent.
    """
    min_mass = (_TAIL_FRACTION * min_score) ** 2
    indexed = right.prefixes(min_mass)
    probes = left.prefixes(min_mass)
    keys = _index_keys(right.codes[indexed], right.masses[indexed])
    right_rows = right.owners[indexed]
    weights = right.weights[indexed]
    codes = code_map[left.codes[probes]]
    hit_starts, hit_counts = np.zeros((2, len(left.codes)), np.intp)
    hit_starts[probes] = keys.searchsorted(_index_keys(codes, 1.5))
    hit_counts[probes] = keys.searchsorted(
        _index_keys(codes, min_mass / left.masses[probes])
    )
    hit_counts -= hit_starts

    n_right = len(right.ids)
    min_partial_score = (1 - _TAIL_FRACTION) * min_score
    n_rows = min(max(_BATCH_CELLS // n_right, 1), _BATCH_VECTORS)
    partial_scores = np.zeros(n_rows * n_right)
    costs = np.maximum(left.sizes, math.ceil(_BATCH_POSTINGS / n_rows))
    for batch in _batch_slices(costs, _BATCH_POSTINGS):
        start, stop = left.starts[[batch.start, batch.stop]]
        postings = start + np.flatnonzero(hit_counts[start:stop])
        if not len(postings):
            continue
        candidate_chunks = []
        for chunk in _batch_slices(hit_counts[postings], _BATCH_CELLS):
            left_idx = postings[chunk]
            n_hits = hit_counts[left_idx]
            hits = _concat_ranges(hit_starts[left_idx], n_hits)
            cells = ((left.owners[left_idx] - batch.start) * n_right).repeat(
                n_hits
            ) + right_rows[hits]
            np.add.at(
                partial_scores,
                cells,
                left.weights[left_idx].repeat(n_hits) * weights[hits],
            )
            candidate_chunks.append(
                cells[partial_scores.take(cells) >= min_partial_score]
            )
        partial_scores[cells if len(candidate_chunks) == 1 else slice(None)] = 0
        candidates = np.unique(np.concatenate(candidate_chunks))
        if left is right:
            candidates = candidates[
                batch.start + candidates // n_right < candidates % n_right
            ]
        if len(candidates):
            yield batch, *np.divmod(candidates, n_right)


def _score_candidates(
    left: VectorBlock,
    right: VectorBlock,
    code_map: np.ndarray,
    batch: slice,
    batch_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each candidate pair over all terms."""
    left_idx = slice(*left.starts[[batch.start, batch.stop]])
    codes = code_map[left.codes[left_idx]]
    # Terms missing from the batch map to column 0. Terms missing from the right block (code -1)
    # use the last entry.
    columns = np.zeros(len(right.terms) + 1, np.int32)
    columns[codes] = np.arange(1, len(codes) + 1)
    dense = np.zeros((batch.stop - batch.start, len(codes) + 1))
    dense[left.owners[left_idx] - batch.start, columns[codes]] = left.weights[left_idx]
    scores = np.empty(len(batch_rows))
    for chunk in _batch_slices(right.sizes[right_rows], _BATCH_CELLS):
        sizes = right.sizes[right_rows[chunk]]
        right_idx = _concat_ranges(right.starts[right_rows[chunk]], sizes)
        cells = (batch_rows[chunk] * dense.shape[1]).repeat(sizes) + columns[
            right.codes[right_idx]
        ]
        products = dense.take(cells) * right.weights[right_idx]
        scores[chunk] = np.add.reduceat(products, sizes.cumsum() - sizes)
    return scores


def _top_k_per_vector(pairs: list[Pairs], k: int) -> Pairs:
    doc_ids, neighbour_ids, scores = map(np.concatenate, zip(*pairs))
    order = np.lexsort(
        (neighbour_ids, -np.floor(scores * 10**SCORE_DECIMALS + 0.5), doc_ids)
    )
    sorted_ids = doc_ids[order]
    top_k = order[np.arange(len(order)) - sorted_ids.searchsorted(sorted_ids) < k]
    return doc_ids[top_k], neighbour_ids[top_k], scores[top_k]


def _unit_weights(
    tfidf: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised weights and masses of concatenated vectors.

    Masses are slightly overestimated so that rounding errors never prune a valid pair.
    """
    starts = sizes.cumsum() - sizes
    weights = tfidf / np.sqrt(np.add.reduceat(tfidf * tfidf, starts)).repeat(sizes)
    squares = weights * weights
    squares[starts[1:]] -= 1
    return weights, squares.cumsum() + _MASS_TOLERANCE


def _index_keys(codes: np.ndarray, masses: np.ndarray | float) -> np.ndarray:
    return 2.0 * codes - masses


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = sizes.cumsum()
    return (starts - ends + sizes).repeat(sizes) + np.arange(ends[-1])


def _batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of a single oversized item."""
    ends, start = sizes.cumsum(), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(ends.searchsorted(ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop
