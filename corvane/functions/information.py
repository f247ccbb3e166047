"""Entropy and information gain, in bits, computed from class counts."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gains within this tolerance are treated as equal, so floating-point error never decides a split.
GAIN_TOLERANCE = 1e-12
GAIN_DECIMALS = 9


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)


def n_log_n(count: Column) -> Column:
    """Return ``count * log2(count)``, or 0 when the count is 0."""
    return count * F.log2(F.greatest(count, F.lit(1)))


def weighted_entropy(counts: Sequence[Column]) -> Column:
    """Return a group's entropy multiplied by its size, or 0 for an empty group."""
    return n_log_n(total(counts)) - total(n_log_n(count) for count in counts)


def entropy(counts: Sequence[Column]) -> Column:
    """Return a group's entropy from its per-class counts, or null for an empty group."""
    return F.try_divide(weighted_entropy(counts), total(counts))


def information_gain(left: Sequence[Column], parent: Sequence[Column]) -> Column:
    """Return the entropy reduction from splitting ``parent`` into ``left`` and the remainder.

    Both arguments are per-class counts. The gain is 0 if either child is empty.
    """
    right = [n_parent - n_left for n_parent, n_left in zip(parent, left, strict=True)]
    weighted_gain = (
        weighted_entropy(parent) - weighted_entropy(left) - weighted_entropy(right)
    )
    return F.greatest(weighted_gain / total(parent), F.lit(0.0))
