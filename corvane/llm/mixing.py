"""Mix data sources to target weights using only DataFrame functions.

The token budget is allocated down a hierarchy such as domain, language, source. Each node splits
its budget among its children by weight. A child's shortfall is redistributed to its siblings, and
propagates upward only when they are all exhausted. Each leaf then fills its budget from a sequence
of epochs, each a seeded permutation of its documents.

Text is never sorted or shuffled: a histogram of the sampling hashes gives each leaf's cutoff, and
documents are filtered against that cutoff as they are scanned.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import temp_column_name
from corvane.llm.support.words import WORD_PATTERN
from corvane.operators.ordering import add_running_totals
from corvane.operators.skew import broadcast_if_small
from corvane.workspace import Stored

_BUCKET_ROWS = 256


def weights_by(
    column: str, weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Map each value of a column to its weight. Nulls and unlisted values get ``default``."""
    cases = [
        F.when(F.col(column) == value, float(weight))
        for value, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return a row per sampled document and epoch, with ``n_tokens``, 0-based ``epoch`` and ``draw``.

    ``levels`` maps each hierarchy column, top level first, to a node's weight among its siblings:
    an expression over that column and those above it. A weight that is not positive and finite
    excludes the subtree. Null is treated like any other value. ``total_tokens`` defaults to the
    corpus size and ``tokens`` to the word count. Rows without tokens are never sampled.

    A leaf's rows, ordered by (epoch, draw), are the shortest prefix of its epochs that meets its
    budget, so the last document may overshoot. Rows with the same id and text have the same draw
    and are sampled together. No leaf contributes more than ``max_epochs`` times its tokens, even if
    the total falls short as a result.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "Need at least one level, max_epochs > 0 and total_tokens >= 0"
        )
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    n_tokens = F.greatest(tokens.cast("long"), F.lit(0))
    doc_hash = F.xxhash64("doc_id", "text")
    leaf = F.struct(*levels)
    token_counts = docs.select(leaf, doc_hash, n_tokens).toDF(
        "leaf", "identity", "tokens"
    )
    doc_sizes = Stored(token_counts, "sizes")
    leaf_totals = doc_sizes.frame.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("n")
    )
    leaves = Stored(
        leaf_totals, "leaves", supply=F.zeroifnull(F.sum("supply")), largest=F.max("n")
    )
    target_tokens = leaves["supply"] if total_tokens is None else total_tokens
    budgets = Stored(
        allocate_leaf_budgets(leaves, levels, target_tokens, max_epochs), "budgets"
    )
    cutoffs = Stored(
        _compute_epoch_cutoffs(doc_sizes.frame, budgets.frame, leaves, seed), "ends"
    )
    for intermediate in (doc_sizes, leaves, budgets):
        intermediate.release()

    cutoff_col = temp_column_name()
    cutoff_lookup = broadcast_if_small(
        cutoffs.frame.select(F.struct("*").alias(cutoff_col)), leaves.rows
    )
    with_cutoffs = docs.withColumn("n_tokens", n_tokens).join(
        cutoff_lookup, leaf == F.col(cutoff_col)["leaf"]
    )
    epochs = F.col(cutoff_col)["epochs"]
    n_copies = epochs + F.when(
        _sampling_hash(seed, epochs, doc_hash) <= F.col(cutoff_col)["last_draw"], 1
    ).otherwise(0)
    epoch_ids = F.when(
        (n_copies > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_copies - 1)
    )
    mixed = with_cutoffs.withColumn("epoch", F.explode(epoch_ids))
    return mixed.withColumn(
        "draw", _sampling_hash(seed, F.col("epoch"), doc_hash)
    ).drop(cutoff_col)


def allocate_leaf_budgets(
    leaves: Stored, levels: Mapping[str, Column], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Return the (leaf, supply) rows that have tokens and valid weights, with their ``budget``."""
    level_cols = list(levels)
    weights = [weight.cast("double") for weight in levels.values()]
    has_valid_weights = reduce(and_, [(w > 0) & (w < float("inf")) for w in weights])
    supply_col = temp_column_name()
    paths = leaves.frame.filter("supply > 0").select(
        "leaf.*", F.col("supply").alias(supply_col)
    )
    budgets = None
    for depth, weight in enumerate(weights):
        by_node = paths.filter(has_valid_weights).groupBy(
            (F.struct(*level_cols[:depth]) if depth else F.lit(0)).alias("parent"),
            F.struct(*level_cols[: depth + 1]).alias("node"),
            weight.alias("weight"),
        )
        nodes = by_node.agg(
            F.sum(F.floor(F.col(supply_col) * float(max_epochs))).alias("capacity")
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("node", "parent"), "parent")
        budgets = _split_parent_budgets(
            Stored(nodes, "nodes").frame, at_most=leaves.rows
        )
    rounded_budgets = budgets.selectExpr(
        "node AS leaf", "bigint(round(budget)) AS budget"
    )
    return leaves.frame.join(rounded_budgets, "leaf")


def _split_parent_budgets(nodes: DataFrame, at_most: int) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capped at ``capacity``, into (node, budget) rows."""
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("node")]
    running_totals = add_running_totals(
        nodes, ["parent"], sort_keys, ["capacity", "weight"], at_most
    )
    # Each node gives a candidate rate in tokens per unit of weight, assuming only the preceding
    # siblings are exhausted. Every incorrect candidate is too low, so take the maximum.
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), F.col("weight")
    )
    rate = F.max((F.col("budget") - F.col("capacity_before")) / remaining_weight)
    with_rates = nodes.join(
        running_totals.groupBy("parent").agg(rate.alias("rate")), "parent"
    )
    return with_rates.selectExpr("node", "least(capacity, rate * weight) AS budget")


def _sampling_hash(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), doc_hash)


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, leaves: Stored, seed: int
) -> DataFrame:
    """Return (leaf, epochs, last_draw): the number of full epochs and any partial epoch's cutoff."""
    epoch_plans = budgets.selectExpr(
        "leaf",
        "budget DIV supply AS epochs",
        "budget % supply AS rest",
        f"64 - greatest(int(ceil(log2(n / {_BUCKET_ROWS}))), 1) AS shift",
    )
    bucketed = (
        doc_sizes.join(
            broadcast_if_small(epoch_plans.filter("rest > 0"), leaves.rows), "leaf"
        )
        .withColumn("draw", _sampling_hash(seed, F.col("epochs"), F.col("identity")))
        .withColumn("bucket", F.expr("shiftright(draw, shift)"))
    )
    n_buckets = 2 + 2 * (leaves["largest"] or 0) // _BUCKET_ROWS
    cutoff_buckets = broadcast_if_small(
        _find_budget_cutoff(bucketed, "bucket", n_buckets), leaves.rows
    )
    candidates = bucketed.drop("rest").join(cutoff_buckets, ["leaf", "bucket"])
    cutoffs = _find_budget_cutoff(candidates, "draw", 2 * _BUCKET_ROWS).selectExpr(
        "leaf", "draw AS last_draw"
    )
    return epoch_plans.select("leaf", "epochs").join(cutoffs, "leaf", "left")


def _find_budget_cutoff(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """Find each leaf's ``key`` where cumulative tokens reach ``rest``, and the budget left before it."""
    key_totals = rows.groupBy("leaf", "rest", key).agg(F.sum("tokens").alias("tokens"))
    running_totals = add_running_totals(
        key_totals, ["leaf"], [key], ["tokens"], at_most
    )
    cutoffs = running_totals.filter(
        "tokens_before < rest AND rest <= tokens_before + tokens"
    )
    return cutoffs.selectExpr("leaf", key, "rest - tokens_before AS rest")
