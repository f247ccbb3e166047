"""Score texts with an n-gram model trained on the corpus, using a weighted backoff automaton.

Each state is a history seen in training. It has an arc for each token observed after that history,
weighted by the smoothed probability, and a failure arc to the next shorter history, weighted by
the probability mass left for all other tokens (Allauzen, Mohri and Roark, 2003). N-grams are not
pruned, so the automaton is as large as the corpus. Its counts are sharded, and each batch of texts
builds only the states and arcs that it can reach.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import Fields, temp_column_name
from corvane.llm.support.corpus_totals import BatchEntries, with_corpus_totals
from corvane.llm.support.words import longer_ngrams, split_words
from corvane.workspace import Stored

# Pseudocount shared by all out-of-vocabulary (OOV) words.
_UNSEEN_PSEUDOCOUNT = 0.5
_TOKENS_PER_LANE = 32
# These bits of a higher-order n-gram hash only select its shard, so the shuffled key omits them.
_ROUTE_ONLY_BITS = 12


@dataclass(frozen=True)
class SmoothingConfig:
    """Two-stage smoothing (Zhai and Lafferty, 2002) for n-grams of up to ``order`` tokens.

    For a history seen c times, the relative frequencies of the next token get the interpolation
    weight ``trust * c / (c + prior)``. The remaining weight goes to the next shorter history.
    """

    order: int = 3
    trust: float = 0.5
    prior: float = 4.0

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 <= self.trust < 1 or self.prior <= 0:
            raise ValueError(
                f"Need order >= 1, 0 <= trust < 1 and prior > 0, not {self}"
            )

    def own_share(self, counts: np.ndarray) -> np.ndarray:
        return self.trust * counts / (counts + self.prior)


def score_texts(
    docs: DataFrame, trains: Column, smoothing: SmoothingConfig = SmoothingConfig()
) -> DataFrame:
    """Train on the rows where ``trains`` is true (not false or null), then score all rows.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    A null or empty text has only that token. The ``text`` column is replaced by:

    - ``n_tokens`` and ``n_known``: the total and in-vocabulary token counts;
    - ``train_tokens``: N, the number of training tokens;
    - ``score``: the log10 probability of the text, treating all OOV words as a single class;
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing.

    If there are no training rows, every token is OOV and both scores are 0. N-grams are compared
    by hash, using all 64 bits for unigrams.
    """
    type_share_col = temp_column_name()
    schema = (
        "n_tokens long, n_known long, train_tokens long, base_score double, score double, "
        f"{type_share_col} double"
    )
    weight = F.when(trains, 1).otherwise(0)
    extract_ngrams = partial(_Ngrams, smoothing, type_share_col)
    scored_docs = with_corpus_totals(docs, weight, extract_ngrams, np.add, schema)
    # Each of a training token's c occurrences contributes 1 / c, so the sum is the vocabulary size.
    table = Stored(scored_docs, "scores", n_types=F.zeroifnull(F.sum(type_share_col)))
    base_mass = F.col("train_tokens") + _UNSEEN_PSEUDOCOUNT * (
        round(table["n_types"]) + 1
    )
    base_score = F.col("base_score") - F.col("n_tokens") * F.log10(base_mass)
    return table.frame.withColumn("base_score", base_score).drop(type_share_col)


class _Ngrams:
    """The n-grams of one batch, weighted 1 for training texts and 0 otherwise."""

    def __init__(
        self,
        smoothing: SmoothingConfig,
        type_share_col: str,
        texts: pa.Array,
        weights: np.ndarray,
    ) -> None:
        self._smoothing = smoothing
        self._share_name = type_share_col
        words = split_words(pc.ascii_lower(texts))
        self._tokens, doc_indices, self._depths = words.marked_hashes(1)
        self._weights = weights.astype(np.int8)[doc_indices]

    def entries(self) -> BatchEntries:
        """Return entries for the empty n-gram (total token count), then each order by position."""
        hashes = [np.zeros(1, np.uint64)]
        values = [self._weights[self._depths > 0].sum(keepdims=True, dtype=np.int32)]
        ngrams = np.zeros_like(self._tokens)
        for history_length in range(self._smoothing.order):
            ngrams = longer_ngrams(ngrams, self._tokens)
            hashes.append(ngrams[self._depths >= history_length])
            values.append(self._weights[self._depths >= history_length])
        keys = np.concatenate(hashes)
        shard_keys = keys.astype(np.uint32)
        keys[1 + len(self._tokens) :] >>= _ROUTE_ONLY_BITS
        return BatchEntries(keys, shard_keys, np.concatenate(values))

    def results(self, totals: np.ndarray, slots: np.ndarray) -> Fields:
        root, offset = slots[0], 1
        ngram_ids = [np.full(len(self._tokens), root)]
        for history_length in range(self._smoothing.order):
            positions = np.flatnonzero(self._depths >= history_length)
            ngram_ids.append(np.full(len(self._tokens), -1, np.int32))
            ngram_ids[-1][positions] = slots[offset : offset + len(positions)]
            offset += len(positions)
        scores = _BackoffAutomaton(self._smoothing, totals, ngram_ids).traverse(
            ngram_ids[1]
        )
        counts = totals.take(ngram_ids[1])
        is_token = self._depths > 0
        text_starts = np.flatnonzero(~is_token)

        def sum_per_text(values: np.ndarray | int) -> np.ndarray:
            return np.add.reduceat(np.where(is_token, values, 0), text_starts)

        n_tokens = sum_per_text(1)
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(counts > 0),
            "train_tokens": np.full_like(n_tokens, totals[root]),
            "base_score": sum_per_text(np.log10(counts + _UNSEEN_PSEUDOCOUNT)),
            "score": sum_per_text(scores),
            self._share_name: sum_per_text(self._weights / np.maximum(counts, 1)),
        }


class _BackoffAutomaton:
    """The subset of the backoff automaton that is reachable from one batch.

    States and arc labels are n-gram indices into ``counts``. ``ngram_ids[n]`` holds the index of
    the n-gram ending at each position in the batch, or -1 if too few tokens precede it in its text.
    """

    def __init__(
        self,
        smoothing: SmoothingConfig,
        counts: np.ndarray,
        ngram_ids: list[np.ndarray],
    ) -> None:
        self._order = smoothing.order
        self._root = ngram_ids[0][0]
        root_mass = counts[self._root] + _UNSEEN_PSEUDOCOUNT
        self._failure_targets = np.full(len(counts), self._root)
        self._failure_weights = np.log10(1 - smoothing.own_share(counts))
        self._failure_weights[self._root] = math.log10(_UNSEEN_PSEUDOCOUNT / root_mass)
        probabilities = np.ones(len(counts))
        keys, weights, targets = [], [], []
        for n in range(1, self._order + 1):
            ngram, pos = _seen_ngrams(ngram_ids[n], counts)
            history = ngram_ids[n - 1].take(pos - 1)
            suffix = ngram_ids[n - 1].take(pos)
            ngram_counts = counts.take(ngram)
            if n == 1:
                prob = ngram_counts / root_mass
            else:
                history_counts = counts.take(history)
                interp_weight = smoothing.own_share(history_counts)
                frequency = ngram_counts / np.maximum(history_counts, ngram_counts)
                prob = interp_weight * frequency + (
                    1 - interp_weight
                ) * probabilities.take(suffix)
            probabilities[ngram], self._failure_targets[ngram] = prob, suffix
            keys.append(_arc_key(history, ngram_ids[1].take(pos)))
            weights.append(np.log10(prob))
            targets.append(ngram if n < self._order else suffix)
        keys = np.concatenate(keys)
        sort_order = np.argsort(keys)
        self._arc_keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._arc_weights = np.concatenate(weights)[sort_order]
        self._arc_targets = np.concatenate(targets)[sort_order]

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, reading from left to right.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to find its initial state.
        """
        lane_starts = np.arange(0, len(labels), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), self._root)
        weights = [
            self._step(states, labels.take(lane_starts + offset, mode="clip"))
            for offset in range(1 - self._order, _TOKENS_PER_LANE)
        ]
        return np.column_stack(weights[self._order - 1 :]).ravel()[: len(labels)]

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place, backing off until its label matches; return the weights."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        for _ in range(self._order):
            keys = _arc_key(states[lanes], labels[lanes])
            # Sorted lookups keep the top levels of the binary search in the CPU cache.
            sort_order = np.argsort(keys)
            lanes, keys = lanes[sort_order], keys[sort_order]
            arcs = np.searchsorted(self._arc_keys, keys)
            has_arc = self._arc_keys[arcs] == keys
            matched_lanes = lanes.compress(has_arc)
            arcs = arcs.compress(has_arc)
            weights[matched_lanes] += self._arc_weights[arcs]
            states[matched_lanes] = self._arc_targets[arcs]
            lanes = lanes.compress(~has_arc)
            unmatched_states = states[lanes]
            weights[lanes] += self._failure_weights[unmatched_states]
            states[lanes] = self._failure_targets[unmatched_states]
            # The root's failure arc consumes the token as an OOV word.
            lanes = lanes[unmatched_states != self._root]
        return weights


def _arc_key(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | labels


def _seen_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``ngrams`` seen in training, and one position at which each occurs."""
    positions = np.full(len(counts) + 1, -1, np.int32)
    positions[ngrams] = np.arange(len(ngrams), dtype=np.int32)
    seen_ids = np.flatnonzero((positions[:-1] >= 0) & (counts > 0))
    return seen_ids, positions.take(seen_ids)
