import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corvane.llm import jobs
from corvane.llm.backoff_automaton import SmoothingConfig, score_texts
from corvane.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    tokenise_lower,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = [
    "doc_id",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]


class ReferenceInterpolatedModel:
    """Recursive reference implementation of the n-gram model, without automaton states or arcs."""

    def __init__(self, texts, smoothing):
        self.smoothing, self.counts = smoothing, Counter()
        for tokens in map(self.marked, texts):
            for n in range(1, smoothing.order + 1):
                self.counts.update(
                    tokens[i : i + n] for i in range(len(tokens) - n + 1)
                )
        self.types = [
            ngram[0]
            for ngram in self.counts
            if len(ngram) == 1 and ngram != (" start",)
        ]
        self.total = sum(self.counts[token,] for token in self.types)

    @staticmethod
    def marked(text):
        return (" start", *tokenise_lower(text), " end")

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] or 0.5) / (self.total + 0.5)
        history_count = self.counts[ngram[:-1]]
        weight = self.smoothing.own_share(history_count)
        return weight * self.counts[ngram] / (history_count or 1) + (
            1 - weight
        ) * self.chance(ngram[1:])

    def results(self, text):
        tokens = self.marked(text)
        order = self.smoothing.order
        counts = [self.counts[token,] for token in tokens[1:]]
        smoothed_total = self.total + 0.5 * (len(self.types) + 1)
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        score = math.fsum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            self.total,
            base_score,
            score,
        )


def test_job_matches_reference_model(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    model = ReferenceInterpolatedModel(
        [text for doc_id, text in rows if not held_out[doc_id]], SmoothingConfig()
    )
    expected = [
        (doc_id, held_out[doc_id], *model.results(text)) for doc_id, text in rows
    ]
    assert_same_rows(jobs.language_model_scores(spark, small_dir), expected)


@pytest.mark.parametrize("order", [1, 4])
def test_edge_cases_match_reference_model(spark, small_batches, order):
    rows = EDGE_CASE_ROWS + [
        (n, random_text(n * 9, seed=n, vocabulary=30)) for n in range(30)
    ]
    model = ReferenceInterpolatedModel(
        [text for n, text in rows if n is not None and n % 3], SmoothingConfig(order)
    )
    docs = add_conflicting_columns(table(spark, rows), "score", "n_tokens")
    scored = score_texts(docs, F.col("doc_id") % 3 != 0, SmoothingConfig(order))
    assert_same_rows(
        scored.select(RESULT_COLUMNS), [(n, *model.results(text)) for n, text in rows]
    )


@pytest.mark.parametrize(
    "history", [(), (" start",), ("w1",), ("w1", "w2"), ("new", "w1")]
)
def test_reference_probabilities_sum_to_one(history):
    model = ReferenceInterpolatedModel(
        [random_text(200, seed, vocabulary=20) for seed in range(3)], SmoothingConfig()
    )
    assert sum(
        model.chance((*history, t)) for t in [*model.types, "new"]
    ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_texts(table(spark, [(1, "a b")]), F.lit(False))
    assert_same_rows(scored, [(1, 3, 0, 0, 0.0, 0.0)])
    assert score_texts(table(spark, []), F.lit(True)).collect() == []
