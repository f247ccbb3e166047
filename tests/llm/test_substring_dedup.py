import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvane.llm import jobs, jobs_sql
from corvane.llm.substring_dedup import remove_duplicate_substrings, rolling_hashes
from corvane.llm.support.batches import BATCH_BYTES_KEY
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    add_conflicting_columns,
    tokenise,
)
from tests.support import assert_same_rows, configured, run_sql


def reference_substring_dedup(rows, size):
    def iter_windows(text):
        words = tokenise(text)
        return enumerate(
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        )

    min_ids = {}
    for doc_id, text in rows:
        for _, window in iter_windows(text):
            min_ids[window] = min(
                min_ids.get(window, math.inf), math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        rank = math.inf if doc_id is None else doc_id
        duplicate_starts = [
            start for start, window in iter_windows(text) if min_ids[window] < rank
        ]
        removed_positions = {
            start + n for start in duplicate_starts for n in range(size)
        }
        kept_words = [
            word for i, word in enumerate(tokenise(text)) if i not in removed_positions
        ]
        yield doc_id, len(tokenise(text)), len(removed_positions), kept_words, sorted(
            removed_positions
        )


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.repeated_passages(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.REPEATED_PASSAGES, small_dir))
    assert any(actual["n_removed"].to_pylist())


@pytest.mark.parametrize("size", [3, 50])
def test_edge_case_rows_match_brute_force(spark, small_batches, size):
    shared_text = random_text(55, seed=7)
    overlapping_rows = [
        (n, f"{random_text(n, seed=n)}\n{shared_text} {random_text(n % 7, seed=-n)}")
        for n in range(60)
    ]
    rows = EDGE_CASE_ROWS + overlapping_rows
    deduped = remove_duplicate_substrings(
        add_conflicting_columns(table(spark, rows), "n_words", "removed"), size
    ).collect()
    positions = [[n for span in row.removed for n in range(*span)] for row in deduped]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tokenise(r.text), p)
        for r, p in zip(deduped, positions)
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, size))
    assert all(
        a.end < b.start for row in deduped for a, b in zip(row.removed, row.removed[1:])
    )
    assert all((row.doc_id, row.text) in rows for row in deduped if not row.n_removed)
    assert {row.number for row in deduped} == {"mine"}


def test_plan_has_one_grouped_map_regardless_of_shard_count(spark, capsys):
    rows = [
        (n, f"{random_text(20, n)} {random_text(10, 7)} {'x' * 2_000}")
        for n in range(10)
    ]
    with configured(spark, {BATCH_BYTES_KEY: 1}):
        deduped_df = remove_duplicate_substrings(table(spark, rows), 3).select(
            "doc_id", "n_words", "n_removed"
        )
    deduped_df.explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInArrow") == 1
    assert_same_rows(
        deduped_df, [row[:3] for row in reference_substring_dedup(rows, 3)]
    )


def test_preserves_layout_around_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny é "), (3, "z a b c\n"), (4, "a b c")]
    deduped_df = remove_duplicate_substrings(table(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, [(1, "a b c"), (2, " x\n\ny é "), (3, "z "), (4, "")])


def test_rejects_nondeterministic_input(spark):
    nondeterministic_udf = F.udf(lambda: f"a b {np.random.default_rng().random()}")
    docs_df = table(spark, [(1, ""), (2, "")]).withColumn(
        "text", nondeterministic_udf()
    )
    with pytest.raises(Exception, match="changed between two scans"):
        remove_duplicate_substrings(docs_df, 2).collect()


def test_rolling_hashes_match_direct_polynomial_evaluation():
    tokens = np.random.default_rng(0).integers(2**64, size=20, dtype=np.uint64)
    expected = [
        sum(int(tokens[s + j]) * 12345**j for j in range(6)) % 2**64 for s in range(15)
    ]
    assert rolling_hashes(tokens, np.arange(15), 6, 12345).tolist() == expected


def test_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
