"""Join each document's key frequencies to a weight table and compute the weighted sum.

Keys in text are heavily skewed, so the join has two parts. A bounded number of hot keys are
copied to every task and summed map-side. Only the frequencies of the remaining, rare keys are
shuffled to the shards of the table.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.llm.support.batches import (
    Fields,
    to_list_array,
    get_batch_bytes,
    apply_text_udf,
)
from corvane.llm.support.words import count_pairs
from corvane.workspace import Stored

HOT_KEYS_CONF_KEY = "spark.corvane.hotKeys"
_MAX_HOT_KEY_LENGTH = 64


class Occurrences(NamedTuple):
    """A batch's dictionary-encoded keys: text ``owners[i]`` contains ``keys[codes[i]]``.

    ``lengths`` is an arbitrary per-text count that is passed through to the caller.
    """

    keys: pa.Array
    owners: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def sum_weights(
    docs: DataFrame,
    row: Column,
    extract_keys: Callable[[pa.Array], Occurrences],
    weights: DataFrame,
) -> DataFrame:
    """Return (row, length, total) per document. Keys missing from ``weights`` have zero weight.

    ``weights`` is a materialized table of distinct (key, weight, load). ``load`` is a key's expected
    frequency, in any unit, and must be positive. It only affects the join strategy for that key.
    """
    is_hot = _is_hot_key(weights)
    hot_table = weights.filter(is_hot).select("key", "weight").toArrow()
    hot_keys = hot_table["key"].combine_chunks()
    hot_weights = np.append(hot_table["weight"].to_numpy(), 0)

    def split_hot_and_rare(texts: pa.Array) -> Fields:
        keys, row_indices, codes, lengths = extract_keys(texts)
        row_indices, codes, counts = count_pairs(row_indices, codes)
        hot_indices = pc.index_in(keys, hot_keys).fill_null(-1).to_numpy()[codes]
        is_rare = hot_indices < 0
        rare_counts = {"key": keys.take(codes[is_rare]), "n": counts[is_rare]}
        return {
            "length": lengths,
            "hot_total": np.bincount(
                row_indices, counts * hot_weights[hot_indices], len(texts)
            ),
            "rare": to_list_array(row_indices[is_rare], len(texts), rare_counts),
        }

    key_type = dict(weights.dtypes)["key"]
    result_schema = (
        f"length long, hot_total double, rare array<struct<key {key_type}, n long>>"
    )
    parts = apply_text_udf(
        "text", split_hot_and_rare, result_schema, get_batch_bytes(docs.sparkSession)
    )
    indexed_df = docs.select(row.alias("row"), parts.alias("parts")).select(
        F.monotonically_increasing_id().alias("row_no"), "row", "parts.*"
    )
    frequencies = Stored(indexed_df, "frequencies").frame
    rare_totals = (
        frequencies.select("row_no", F.inline("rare"))
        .join(weights.filter(~is_hot), "key")
        .groupBy("row_no")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("rare_total"))
    )
    total = F.col("hot_total") + F.zeroifnull("rare_total")
    return frequencies.join(rare_totals, "row_no", "left").select(
        "row", "length", total.alias("total")
    )


def _is_hot_key(weights: DataFrame) -> Column:
    """Build a predicate for the most frequent short keys, up to the limit, from a load histogram."""
    remaining_capacity = settings.get_positive_int(
        weights.sparkSession, HOT_KEYS_CONF_KEY, 500_000
    )
    is_short = F.octet_length(F.col("key").cast("string")) <= _MAX_HOT_KEY_LENGTH
    load_bucket = F.floor(8 * F.log2("load"))
    is_hot = F.lit(False)
    for bucket, n_keys in sorted(
        weights.filter(is_short).groupBy(load_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= n_keys
        if remaining_capacity >= 0:
            is_hot = is_short & (load_bucket >= bucket)
    return is_hot
