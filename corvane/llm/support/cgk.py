"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current symbol, then advances or stays based on a random bit derived from the step
and the symbol. Two walks misaligned by an edit soon realign, so a small edit distance maps to a
small Hamming distance. A signature samples a few coordinates of one such embedding.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TRIALS = 1_000
_WALK_BATCH_SIZE = 32
_MAX_WALKS = 4_096


@dataclass(frozen=True)
class Walks:
    """CGK parameters per step and walk: an odd multiplier for the random bit, and a sampling flag."""

    coins: np.ndarray
    is_sampled: np.ndarray

    @classmethod
    def draw(cls, size: int, n_samples: int, seed: int, walk_ids: range) -> "Walks":
        """Generate walks for ``size`` symbols, ending after ``2 * size`` steps, where padding begins."""
        n_steps, n_strata = 2 * size, min(n_samples, size)
        strata = n_steps * np.arange(n_strata + 1) // n_strata
        multipliers = np.empty((n_steps, len(walk_ids)), np.uint64)
        is_sampled = np.zeros(multipliers.shape, bool)
        for column, walk_id in enumerate(walk_ids):
            rng = np.random.default_rng([seed, size, walk_id])
            multipliers[:, column] = (
                rng.integers(2**64, size=n_steps, dtype=np.uint64) | 1
            )
            is_sampled[rng.integers(strata[:-1], strata[1:]), column] = True
        return cls(multipliers, is_sampled)

    def __len__(self) -> int:
        return self.coins.shape[1]

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Compute the (walk, window) signature matrix. Each row of ``windows`` holds hashed symbols."""
        # Pad with 0: its random bit is always 0, so a walk never advances past it.
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (windows.shape[1] + 1), (len(self), 1)
        )
        signatures = np.repeat(self.coins[0, :, None], len(windows), axis=1)
        for multipliers, is_sampled in zip(self.coins[:, :, None], self.is_sampled):
            emitted = symbols[positions]
            signatures[is_sampled] ^= emitted[is_sampled]
            signatures[is_sampled] *= multipliers[is_sampled]
            emitted *= multipliers
            emitted >>= 63
            positions += emitted.view(np.int64)
        return signatures


def calibrate_walks(
    size: int, n_edits: int, recall: float, n_samples: int, seed: int
) -> Walks:
    """Return the fewest walks that achieve ``recall`` at ``n_edits`` edits for every edit pattern.

    The published distortion bounds are far too loose to size an index, so recall is measured on
    random sequences. Scattered insertions and deletions mostly cancel out. A contiguous run causes
    the largest misalignment, and the worst case is at the start of a stratum, just before a sample.
    """
    rng = random.Random(seed)
    n_strata = min(n_samples, size)
    sequences = [
        [rng.getrandbits(64) for _ in range(size + n_edits)] for _ in range(_TRIALS)
    ]
    originals = np.array(sequences, np.uint64)[:, :size]
    variants = [
        np.array(
            [_apply_random_edits(s, size, n_edits, rng) for s in sequences], np.uint64
        )
    ]
    noise = np.random.default_rng(seed).integers(
        2**64, size=(2, _TRIALS, n_edits), dtype=np.uint64
    )
    for position in size * np.arange(n_strata) // n_strata:
        delete_start = max(position - n_edits // 2, 0)
        head = originals[:, :delete_start]
        tail = originals[:, delete_start + n_edits :]
        variants.append(np.hstack([noise[0], head, tail, noise[1]]))
        variants.append(
            np.hstack([originals[:, :position], noise[0], originals[:, position:]])
        )
        variants.append(
            np.hstack(
                [originals[:, :position], noise[0], originals[:, position + n_edits :]]
            )
        )
    draw_walks = cache(partial(Walks.draw, size, n_samples, seed))
    n_walks = max(
        _min_walks_for_recall(originals, texts, recall, draw_walks)
        for texts in variants
    )
    if n_walks > _MAX_WALKS:
        raise ValueError(
            f"Recall {recall} at {n_edits} edits in {size} symbols needs fewer samples"
        )
    return draw_walks(range(n_walks))


def _min_walks_for_recall(
    originals: np.ndarray,
    texts: np.ndarray,
    recall: float,
    draw_walks: Callable[[range], Walks],
) -> float:
    """Return the number of walks needed to achieve ``recall``, or infinity if over the limit.

    An original is matched when its signature collides with that of a window of its edited text.
    """
    size = originals.shape[1]
    unmatched = np.hstack(
        [originals[:, None], sliding_window_view(texts, size, axis=1)]
    )
    # Add two standard errors so that sampling noise does not undersize the index.
    margin = 2 * math.sqrt(recall * (1 - recall) / _TRIALS)
    required_matches = math.ceil(min(recall + margin, 1) * _TRIALS)
    first_match_walks: list[int] = []
    for batch_start in range(0, _MAX_WALKS, _WALK_BATCH_SIZE):
        walks = draw_walks(range(batch_start, batch_start + _WALK_BATCH_SIZE))
        signatures = walks.signatures(unmatched.reshape(-1, size)).reshape(
            len(walks), len(unmatched), -1
        )
        collides = (signatures[:, :, :1] == signatures[:, :, 1:]).any(axis=2)
        is_matched = collides.any(axis=0)
        first_match_walks += sorted(batch_start + collides.argmax(axis=0)[is_matched])
        unmatched = unmatched[~is_matched]
        if len(first_match_walks) >= required_matches:
            return first_match_walks[required_matches - 1] + 1
    return math.inf


def _apply_random_edits(
    sequence: list[int], size: int, n_edits: int, rng: random.Random
) -> list[int]:
    edited = list(sequence)
    for position in sorted(rng.choices(range(size), k=n_edits), reverse=True):
        n_old, n_new = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + n_old] = [rng.getrandbits(64)] * n_new
    return edited[:size]


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance
