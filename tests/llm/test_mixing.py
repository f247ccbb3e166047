import re
import struct
from collections import Counter, defaultdict
from itertools import count

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corvane import settings
from corvane.llm import jobs, mixing
from corvane.llm.mixing import mix_sources, weights_by
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    add_conflicting_columns,
    tokenise,
)
from tests.support import (
    LOW_LIMIT_CONF,
    assert_same_rows,
    configured,
    get_physical_plan,
)

DOC_SCHEMA = "doc_id long, text string, domain string, lang string, source string"


def levels():
    return {
        "domain": weights_by("domain", {"web": 1, "books": 1}),
        "lang": weights_by("lang", {"en": 3}, default=1),
        "source": F.lit(1),
    }


def make_corpus(spark, doc_counts):
    leaves = [leaf for leaf, n in doc_counts.items() for _ in range(n)]
    return table(
        spark, [(n, "word", *leaf) for n, leaf in enumerate(leaves)], DOC_SCHEMA
    )


def spark_hash(*parts):
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return struct.pack("<Q", state)


def stream_prefix(rows, budget, seed):
    """Yield a leaf's (doc_id, epoch) pairs, shuffled per epoch, until the token budget is met."""
    for epoch in count():
        docs_by_sort_key = defaultdict(list)
        for doc_id, text in rows:
            id_parts = [] if doc_id is None else [struct.pack("<q", doc_id)]
            doc_hash = spark_hash(*id_parts, text.encode())
            sort_key = spark_hash(
                struct.pack("<i", seed), struct.pack("<q", epoch), doc_hash
            )
            docs_by_sort_key[struct.unpack("<q", sort_key)].append(
                (doc_id, len(tokenise(text)))
            )
        for _, tied_docs in sorted(docs_by_sort_key.items()):
            if budget <= 0:
                return
            yield from ((doc_id, epoch) for doc_id, _ in tied_docs)
            budget -= sum(n_tokens for _, n_tokens in tied_docs)


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    doc_counts = {
        ("web", "en", "a"): 500,
        ("web", "en", "b"): 10,
        ("web", None, None): 500,
        ("books", "en", "a"): 30,
        ("books", "de", "a"): 100,
        ("spam", "en", "a"): 50,
        (None, "en", "a"): 50,
    }
    docs_df = make_corpus(spark, doc_counts)

    def count_sampled_docs(budget):
        counts = Counter(
            row[2:5] for row in mix_sources(docs_df, levels(), budget).collect()
        )
        return [counts[leaf] for leaf in doc_counts]

    assert count_sampled_docs(400) == [130, 20, 50, 60, 140, 0, 0]
    assert count_sampled_docs(1_060) == [580, 20, 200, 60, 200, 0, 0]
    assert count_sampled_docs(10**6) == [1_000, 20, 1_000, 60, 200, 0, 0]


def test_skewed_leaf_with_edge_cases_yields_prefix_of_shuffled_epochs(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_ROWS", 3)
    rows = EDGE_CASE_ROWS + [(n, random_text(n * 10, seed=n)) for n in range(150)]
    budget = int(1.4 * sum(len(tokenise(text)) for _, text in rows))
    docs_df = table(spark, [(*row, "web", "en", "a") for row in rows], DOC_SCHEMA)
    docs_df = add_conflicting_columns(
        docs_df, "epoch", "n_tokens", "draw", "leaf", "budget", "epochs"
    )
    with configured(spark, {**LOW_LIMIT_CONF, settings.BROADCAST_ROWS: 1}):
        mixed_df = mix_sources(docs_df, levels(), budget, seed=7).select(
            "doc_id", "epoch", "leaf"
        )
        expected = stream_prefix(
            [row for row in rows if tokenise(row[1])], budget, seed=7
        )
        assert_same_rows(mixed_df, [(*sample, "mine") for sample in expected])


def test_job_matches_domain_weights_without_python_udfs(spark, medium_dir):
    mixed_df = jobs.training_mix(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_physical_plan(mixed_df)
    )
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        assert (
            abs(tokens_by_domain[domain] / sum(tokens_by_domain.values()) - weight)
            < 0.02
        )


def test_empty_input(spark):
    assert mix_sources(table(spark, [], DOC_SCHEMA), levels()).collect() == []
