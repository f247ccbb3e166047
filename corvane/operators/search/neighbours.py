"""Exact nearest-neighbour search over documents, using prefix filtering.

1. Documents are deduplicated by term counts, so duplicates add no search cost.
2. Their vectors are hash-partitioned into blocks of bounded size and materialised once.
3. Tasks process pairs of blocks. They compute partial dot products over the rarer terms, prune
   candidates that cannot reach the minimum score with the remaining terms, and fully score the rest.
4. Tasks emit only each document's top matches, so candidate pairs are never shuffled or stored.

No neighbour is missed. Disk usage scales with corpus size, and runtime with the number of block
pairs.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.functions.text import cosine_terms, term_counts
from corvane.operators.ordering import score_desc, top_k_per_group
from corvane.operators.search.vector_blocks import (
    BLOCK_SCHEMA,
    PAIR_SCHEMA,
    VectorBlock,
    find_top_k_pairs,
    pack_block,
)
from corvane.operators.search.vocabulary import (
    Vocabulary,
    smooth_idf,
    compute_term_stats,
)
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.workspace import Stored

# Packed postings are compact, so this many count as one row towards the per-task row limit.
_POSTINGS_PER_ROW = 5


def nearest_neighbours(
    docs: DataFrame, k: int = 10, min_score: float = 0.5
) -> DataFrame:
    """Find up to ``k`` neighbours per document with a similarity of at least ``min_score``.

    Returns (doc_id, neighbour_id, rank, score), excluding self-matches.
    """
    if not 0 < min_score <= 1:
        raise ValueError(
            f"The least score must be above 0 and at most 1, not {min_score}"
        )
    tokenised = docs.withColumn("terms", cosine_terms("text"))
    doc_term_counts = tokenised.select("doc_id", term_counts("terms").alias("bag"))
    bag_id = F.when(
        F.size("bag") > 0, F.array(F.xxhash64("bag"), F.xxhash64(F.lit(1), "bag"))
    )
    bags = Stored(doc_term_counts.withColumn("bag_id", bag_id), "bags")
    members = bags.frame.select("bag_id", "doc_id").dropna()
    # Only the first k + 1 documents in a duplicate group can appear in a top-k neighbour list.
    top_members = top_k_per_group(members, ["bag_id"], ["doc_id"], k + 1).groupBy(
        "bag_id"
    )
    canonical_docs = Stored(
        top_members.agg(
            F.min("doc_id").alias("doc_id"), F.collect_list("doc_id").alias("copies")
        ),
        "originals",
    ).frame

    blocks = Stored(_blocks(bags, canonical_docs), "blocks")
    pairs = Stored(_find_similar_pairs(blocks.frame, k + 1, min_score), "pairs").frame
    blocks.release()
    neighbours = _neighbours_per_bag(pairs, canonical_docs, k + 1)

    hot_keys = find_hot_keys(members, ["bag_id"], at_most=bags.rows)
    candidates = salted_join(members, neighbours, ["bag_id"], hot_keys).filter(
        "doc_id != partner"
    )
    return _top_k_neighbours(candidates, k).selectExpr(
        "doc_id", "partner AS neighbour_id", "rank", "score"
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["doc_id"], [score_desc("score"), "partner"], k)


def _blocks(bags: Stored, canonical_docs: DataFrame) -> DataFrame:
    """Pack the vectors of the deduplicated documents into one row per block."""
    spark = canonical_docs.sparkSession
    postings = bags.frame.select("doc_id", F.inline("bag"))
    vocabulary = Vocabulary.store(
        compute_term_stats(postings, F.lit(bags.rows), smooth_idf)
    )
    n_blocks = max(
        math.ceil(
            vocabulary.n_postings / (_POSTINGS_PER_ROW * settings.task_rows(spark))
        ),
        math.isqrt(4 * spark.sparkContext.defaultParallelism),
    )
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    unique_bags = bags.frame.join(canonical_docs, "doc_id", "left_semi")
    terms = unique_bags.select(block, F.explode("bag.term").alias("term")).distinct()
    docs_by_block, terms_by_block = (
        side.repartition(n_blocks, "block").groupBy("block")
        for side in (
            unique_bags.select(block, "doc_id", "bag"),
            vocabulary.attach(terms),
        )
    )
    return docs_by_block.cogroup(terms_by_block).applyInArrow(pack_block, BLOCK_SCHEMA)


def _find_similar_pairs(blocks: DataFrame, k: int, min_score: float) -> DataFrame:
    """Return the top ``k`` neighbours of each vector as (doc_id, partner, score)."""

    def search_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                left = VectorBlock(row[1].as_py(), row[2].as_py())
                right = (
                    left
                    if row[0] == row[3]
                    else VectorBlock(row[4].as_py(), row[5].as_py())
                )
                yield find_top_k_pairs(left, right, k, min_score)

    # With this hint both sides are read from their files, and neither is shuffled or broadcast.
    right_blocks = blocks.toDF("other", "other_terms", "other_vectors").hint(
        "shuffle_replicate_nl"
    )
    block_pairs = blocks.join(right_blocks, F.col("block") <= F.col("other"))
    return _top_k_neighbours(
        block_pairs.mapInArrow(search_block_pairs, PAIR_SCHEMA), k
    ).drop("rank")


def _neighbours_per_bag(
    pairs: DataFrame, canonical_docs: DataFrame, k: int
) -> DataFrame:
    """Return each bag's top ``k`` documents, including its own, as (bag_id, partner, score)."""
    self_pairs = canonical_docs.selectExpr("doc_id", "doc_id AS partner", "1D AS score")
    duplicates = canonical_docs.selectExpr(
        "doc_id AS partner", "explode(copies) AS copy"
    )
    candidates = (
        pairs.unionByName(self_pairs)
        .join(duplicates, "partner")
        .groupBy("doc_id", F.col("copy").alias("partner"))
        .agg(F.max("score").alias("score"))
    )
    neighbours = _top_k_neighbours(candidates, k).join(canonical_docs, "doc_id")
    return neighbours.select("bag_id", "partner", "score")
