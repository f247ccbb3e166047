import math
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corvane import settings
from corvane.functions import text
from corvane.operators import ordering, sampling, skew
from corvane.sources.tables import local_table
from corvane.workspace import Stored
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    get_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    return spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id % 500 + 1) AS key")


def test_text_functions(spark):
    df = local_table(spark, [("The cat,  CAT\tdog.   é_1 x",)], "text string")
    result_df = df.withColumn("terms", text.cosine_terms("text")).select(
        text.clean_summary("text"),
        text.index_terms("text", ["the"]),
        text.term_counts("terms"),
        F.array(*[text.tab_field("text", position) for position in range(3)]),
    )
    assert tuple(result_df.first()) == (
        "The cat  CAT\tdog.  é_1 x",
        ["cat", "cat", "dog.", "é_1", "x"],
        [("cat", 2), ("dog", 1), ("the", 1), ("é_1", 1)],
        ["The cat,  CAT", "dog.   é_1 x", None],
    )


def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, skewed, tight_limits
):
    lookup_df = spark.range(400).selectExpr("id % 200 AS key", "id AS value")
    with configured(spark, {settings.TASK_ROWS: 20}):
        hot_keys = skew.find_hot_keys(skewed, ["key"], at_most=3_000)
    assert (len(hot_keys.hashes), hot_keys.shards) == (1, 50)
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], hot_keys, "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_rows_are_numbered_in_parallel(skewed, tight_limits):
    numbered_df = ordering.add_row_numbers(skewed, [F.desc("key"), "id"], "no")
    sorted_rows = sorted(get_sorted_rows(skewed), key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        numbered_df, [(*row, i) for i, row in enumerate(sorted_rows, start=1)]
    )
    assert (
        "SinglePartition" not in get_physical_plan(numbered_df)
        and len(numbered_df.inputFiles()) > 1
    )


def test_running_totals_span_range_partitions(skewed, tight_limits):
    totals = Counter()
    running_totals = Counter()
    expected = []
    rows = sorted(get_sorted_rows(skewed))
    for value, key in rows:
        totals[key] += value
    for value, key in rows:
        expected.append((value, key, running_totals[key], totals[key]))
        running_totals[key] += value
    assert_same_rows(
        ordering.add_running_totals(skewed, ["key"], ["id"], ["id"]), expected
    )


def test_top_k_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(ordering.top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_duplicate_rows_are_sampled_independently_and_deterministically(spark):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, NULL, id % 7) AS key")
    sample = get_sorted_rows(sampling.sample_rows(df, 0.1, seed=4))
    for n_rows, n_sampled in ((20_000, len(sample)), (10_000, sample.count((None,)))):
        assert abs(n_sampled - 0.1 * n_rows) <= 2 * math.sqrt(n_rows)
    with configured(spark, {settings.TASK_ROWS: 1_000}):
        assert (
            get_sorted_rows(sampling.sample_rows(df.repartition(5), 0.1, seed=4))
            == sample
        )
    assert get_sorted_rows(sampling.sample_rows(df, 0.1, seed=5)) != sample


def test_training_folds_are_balanced(skewed):
    split_df = sampling.random_split(skewed.select("key"), 0.25, folds=3)
    assert Counter(get_sorted_rows(split_df.select("split", "fold"))) == pytest.approx(
        {("test", None): 750, ("train", 0): 750, ("train", 1): 750, ("train", 2): 750},
        abs=100,
    )


@pytest.mark.parametrize(
    ("n", "n_test"), [(0, 0), (1, 1), (11, 3), (15, 3), (60_001, 12_001)]
)
def test_holdout_split_has_exact_size(spark, tight_limits, n, n_test):
    split_df = sampling.holdout_split(spark.range(n), ["id"])
    assert split_df.agg(F.count("*"), F.count_if(F.col("split") == "test")).first() == (
        n,
        n_test,
    )


def test_holdout_split_depends_on_seed_not_partitioning(skewed):
    baseline = get_sorted_rows(sampling.holdout_split(skewed, ["id"]))
    assert (
        get_sorted_rows(sampling.holdout_split(skewed.repartition(3), ["id"]))
        == baseline
    )
    assert get_sorted_rows(sampling.holdout_split(skewed, ["id"], seed=2)) != baseline


def test_task_retries_do_not_affect_counts_row_numbers_or_samples(skewed, tight_limits):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    assert Stored(flaky_df, "flaky").rows == 3_000
    assert (
        ordering.add_row_numbers(flaky_df, ["id"], "no", start=0)
        .filter("no = id")
        .count()
        == 3_000
    )
    assert_same_rows(sampling.sample_rows(flaky_df), sampling.sample_rows(skewed))
