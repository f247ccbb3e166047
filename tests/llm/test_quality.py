import math
import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from corvane.llm import jobs
from corvane.llm.kneser_ney import KneserNey, discounts
from corvane.llm.quality import classify_quality, fit_trusted_model
from corvane.llm.support.batches import BATCH_BYTES_KEY
from corvane.llm.support.count_tables import KEY_BLOCK_SCHEMA
from corvane.llm.tables import read_corpus_table
from corvane.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SMALL_BATCH_CONF,
    tokenise_lower,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, configured, get_physical_plan

DOC_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *discounts([counts_of_counts[k] for k in range(1, 5)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = (*[" start"] * (self.order - 1), *tokenise_lower(text), " end")
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if not (counts := self.followers.get(ngram[:-1])):
            return self.chance(ngram[1:])
        discount = self.discounts[len(ngram)]
        count = counts[ngram[-1]]
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / counts.total()

    def results(self, text):
        counts = Counter(self.ngrams(text))
        log_prob = math.fsum(
            n * math.log10(self.chance(ngram)) for ngram, n in counts.items()
        )
        return counts.total(), 10 ** (-log_prob / counts.total())


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([60, 20, 10, 5]) == pytest.approx([0.6, 1.1, 1.8])
    assert discounts([60, 0, 10, 5]) == discounts([1, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_perplexities_match_reference(spark, order):
    trusted_texts = [random_text(n * 7, seed=n) for n in range(30)]
    reference = ReferenceKneserNey(trusted_texts, order)
    vocabulary = [*reference.followers[()], "new"]
    assert sum(
        reference.chance(("w1", "w2", t)[-order:]) for t in vocabulary
    ) == pytest.approx(1)
    model = KneserNey.fit(table(spark, list(enumerate([*trusted_texts, None]))), order)
    rows = EDGE_CASE_ROWS + list(enumerate(trusted_texts))
    with configured(spark, SMALL_BATCH_CONF):
        scored_df = model.perplexities(
            add_conflicting_columns(table(spark, rows), "perplexity", "total")
        )
        result_df = scored_df.select("doc_id", "n_tokens", "perplexity")
        assert_same_rows(
            result_df, [(doc_id, *reference.results(text)) for doc_id, text in rows]
        )


def test_drops_low_quality_and_keeps_high_quality_held_out_text(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    trusted_df = labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    model = fit_trusted_model(docs_df, trusted_df, max_documents=200)
    classified_df = classify_quality(docs_df, model).join(
        labels_df.subtract(trusted_df), "doc_id"
    )
    retention_rates = dict(
        classified_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.45


def test_job_retains_at_least_90_percent_per_language(spark, small_dir):
    rows = jobs.document_quality(spark, small_dir).collect()
    assert len(rows) == read_corpus_table(spark, small_dir, "documents").count()
    kept_counts = Counter(row.lang for row in rows if row.kept)
    assert all(
        kept_counts[lang] >= 0.9 * n
        for lang, n in Counter(row.lang for row in rows).items()
    )
    assert kept_counts.total() < len(rows)


def test_job_excludes_high_quality_toxic_text_from_training(spark, tmp_path):
    doc_rows = [(1, "a b " * 20, "x"), (2, "c d " * 20, "x"), (3, "e f " * 20, "x")]
    label_rows = [(1, 1, 0), (2, 1, None), (3, 1, 1)]
    labels_df = table(spark, label_rows, "doc_id long, quality int, toxic int")
    table(spark, doc_rows, DOC_SCHEMA).write.parquet(table_path(tmp_path, "documents"))
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    classified_df = jobs.document_quality(spark, tmp_path, quantile=0.5).select(
        "doc_id", "kept"
    )
    assert_same_rows(classified_df, [(1, True), (2, True), (3, False)])


def test_quantile_threshold_is_per_language_and_includes_ties(spark):
    def make_text(n_unknown):
        return "a b " * 20 + "? " * n_unknown

    rows = [(n, make_text(n), "x") for n in range(10)] + [
        (n, make_text(n), None) for n in range(20, 30)
    ]
    rows += [(40, make_text(3), "y")] * 4
    docs_df = add_conflicting_columns(
        table(spark, rows, DOC_SCHEMA), "kept", "threshold", "share"
    )
    model = fit_trusted_model(
        docs_df, table(spark, [(0,), (0,), (None,)], "doc_id long")
    )
    classified_rows = classify_quality(docs_df, model, quantile=0.7).collect()
    kept_ids = sorted(row.doc_id for row in classified_rows if row.kept)
    assert kept_ids == [*range(7), *range(20, 27), *[40] * 4]
    assert len(classified_rows) == len(rows)
    assert all(row.kept == (row.perplexity <= row.threshold) for row in classified_rows)


def test_empty_training_set_and_empty_input(spark):
    docs_df = table(spark, [(1, "a b", "x"), (2, None, None)], DOC_SCHEMA)
    model = fit_trusted_model(docs_df, docs_df.limit(0))
    assert_same_rows(
        classify_quality(docs_df, model).select("perplexity", "kept"), [(1.0, True)] * 2
    )
    assert classify_quality(docs_df.limit(0), model).collect() == []


def test_job_trains_on_all_trusted_documents(spark, tmp_path):
    rows = [(doc_id, f"a own{doc_id} b", "x") for doc_id in range(2_100)]
    labels_df = table(
        spark, [(row[0], 1, 0) for row in rows], "doc_id long, quality int, toxic int"
    )
    table(spark, rows, DOC_SCHEMA).write.parquet(table_path(tmp_path, "documents"))
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    reference = ReferenceKneserNey([text for _, text, _ in rows], 3)
    result_df = jobs.document_quality(spark, tmp_path).select("n_tokens", "perplexity")
    assert_same_rows(result_df, [reference.results("a own0 b")] * len(rows))


@pytest.mark.parametrize("order", [3, 4])
def test_counts_are_exact_across_batches_shards_and_chunks(spark, order):
    rows = [(n, random_text(150, seed=n % 70, vocabulary=60)) for n in range(90)]
    trusted_rows = rows[:30] + rows[60:] + [(90, "w1 " * 40_000)]
    reference = ReferenceKneserNey([text for _, text in trusted_rows], order)
    with configured(spark, {BATCH_BYTES_KEY: 8_000}):
        result_df = KneserNey.fit(table(spark, trusted_rows), order).perplexities(
            table(spark, rows)
        )
    assert_same_rows(
        result_df, [(doc_id, *reference.results(text)) for doc_id, text in rows]
    )


def test_small_model_is_replicated_to_distribute_lookups_across_tasks(spark):
    rows = [(n, random_text(40, seed=n, vocabulary=30)) for n in range(250)]
    reference = ReferenceKneserNey([text for _, text in rows[:3]], 2)
    with configured(spark, {BATCH_BYTES_KEY: 1_000}):
        model = KneserNey.fit(table(spark, rows[:3]), order=2)
        result_df = model.perplexities(table(spark, rows))
    assert_same_rows(
        result_df, [(doc_id, *reference.results(text)) for doc_id, text in rows]
    )
    keys_df = spark.createDataFrame([], KEY_BLOCK_SCHEMA)
    assert "copy" in get_physical_plan(model.levels[0].look_up(keys_df, n_batches=5))
    assert (
        get_physical_plan(model.levels[0].look_up(keys_df, n_batches=1)).count(
            "Exchange"
        )
        == 1
    )


def file_sizes(roots):
    sizes = {}
    for dirpath, _, filenames in (entry for root in roots for entry in os.walk(root)):
        for path in (os.path.join(dirpath, name) for name in filenames):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def test_peak_scratch_disk_usage_is_bounded_relative_to_input_size(spark):
    rows = [(n, random_text(1_000, seed=n, vocabulary=50_000), "x") for n in range(400)]
    docs_df = table(spark, rows, DOC_SCHEMA)
    shuffle_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    roots = [
        spark.conf.get("spark.checkpoint.dir"),
        *(folder.getPath() for folder in shuffle_dirs),
    ]
    baseline, peak_bytes = file_sizes(roots), 0

    def run_classification():
        return classify_quality(
            docs_df, fit_trusted_model(docs_df, docs_df.filter("doc_id % 3 = 0"))
        ).count()

    with configured(spark, {BATCH_BYTES_KEY: 150_000}), ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_classification)
        while wait([future], timeout=0.05).not_done:
            sizes = file_sizes(roots)
            peak_bytes = max(
                peak_bytes, sum(sizes[path] for path in sizes.keys() - baseline.keys())
            )
    assert future.result() == len(rows)
    assert 0 < peak_bytes < 3 * sum(len(text) for _, text, _ in rows)
