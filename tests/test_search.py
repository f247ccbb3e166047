import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvane import settings
from corvane.functions.custom import make_arrow_udf
from corvane.operators.search.cosine import CosineIndex, cosine_scores, fit_vocabulary
from corvane.operators.search.neighbours import nearest_neighbours
from corvane.operators.search.term_index import build_index
from corvane.plans import search, search_sql
from corvane.sources.tables import local_table, read_table
from corvane.workspace import Stored
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    get_sorted_rows,
    run_sql,
)

TEXTS = ["The cat, cat dog", "dog   bird.", "bird fish", ""]


@pytest.fixture
def docs(spark):
    return local_table(
        spark, list(enumerate(TEXTS, start=1)), "doc_id long, text string"
    )


@pytest.fixture
def text_files(tmp_path) -> list[str]:
    files = {
        "summaries.txt": [f"{10 * i}\t{text}" for i, text in enumerate(TEXTS, start=1)],
        "catalogue.tsv": ["20\tc\tSecond", '30\tc\t"Third', "short"],
        "queries.txt": ["Dog", "the", "Cat bird zzzz"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    return [str(tmp_path / name) for name in files]


def test_build_index_computes_tfidf_weights(docs):
    index_df = build_index(docs, ["the"]).select(
        "doc_id", "term", "tf", F.round("tfidf", 6)
    )
    assert get_sorted_rows(index_df) == [
        (1, "cat", 2, 1.20412),
        (1, "dog", 1, 0.30103),
        (2, "bird.", 1, 0.60206),
        (2, "dog", 1, 0.30103),
        (3, "bird", 1, 0.60206),
        (3, "fish", 1, 0.60206),
    ]


def test_build_index_accepts_explicit_corpus_size(docs):
    assert build_index(docs, [], n_docs=1000).filter(
        "term = 'fish'"
    ).first().idf == pytest.approx(3)


def test_term_search_of_text_files_keeps_untitled_hits(spark, text_files):
    hits_df = search.search_by_term(spark, *text_files).drop("score")
    assert get_sorted_rows(hits_df) == [
        (1, 1, "Dog", 1, "10", None),
        (1, 2, "Dog", 2, "20", "Second"),
    ]


def test_cosine_search_of_text_files_ignores_unknown_terms(spark, text_files):
    hits_df = search.search_by_cosine(spark, *text_files).select(
        "rank", "title", F.round("score", 6)
    )
    assert get_sorted_rows(hits_df) == [
        (1, None, 0.662414),
        (2, "Second", 0.437791),
        (3, '"Third', 0.383322),
    ]


def test_saved_index_is_overwritten_and_searched_with_predicate_pushdown(
    spark, small_dir, odd_dir, tmp_path
):
    index_path = str(tmp_path / "index")
    for data_dir in (small_dir, odd_dir):
        search.tfidf_index(spark, data_dir, index_path)
    hits_df = search.search_stored_index(spark, index_path, ["Action"])
    assert "EqualTo(term,action)" in get_physical_plan(hits_df)
    assert_same_rows(hits_df, run_sql(search_sql.TERM_SPOT_LOOKUP, odd_dir))


def test_saved_cosine_index_matches_recomputed_scores(spark, docs, tmp_path):
    queries_df = local_table(spark, [(1, "bird CAT")], "query_id long, text string")
    CosineIndex.build(docs, str(tmp_path))
    loaded_index = CosineIndex.load(spark, str(tmp_path))
    assert_same_rows(loaded_index.scores(queries_df), cosine_scores(docs, queries_df))


def test_common_terms_respect_broadcast_limit(spark, small_dir):
    vocabulary = fit_vocabulary(
        search.documents(read_table(spark, small_dir, "plot_lines"))
    )
    with configured(spark, {settings.BROADCAST_ROWS: 300}):
        assert 0 < vocabulary.common_terms().count() <= 300 < vocabulary.terms.count()


def test_custom_udfs_clean_text_and_join_tokens(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, plot_lines=[(1, "7\tThe war-zone"), (2, "")], stop_words=[("the",)]
    )
    token_strings_df = search.summary_token_strings(
        spark,
        data_dir,
        clean=make_arrow_udf(lambda text: text.replace("-", " ")),
        join=make_arrow_udf(lambda tokens: "|".join(tokens)),
    )
    assert get_sorted_rows(token_strings_df) == [(1, "war|zone", 2), (2, "", 0)]


def test_vocabulary_estimates_are_within_five_percent(spark, medium_dir):
    exact_sizes = get_sorted_rows(
        run_sql(search_sql.EXACT_VOCABULARY_SIZES, medium_dir)
    )
    assert get_sorted_rows(search.vocabulary_size_approx(spark, medium_dir)) == [
        (rule, n_tokens, pytest.approx(n_terms, rel=0.05))
        for rule, n_tokens, n_terms in exact_sizes
    ]


def assert_valid_nearest_neighbours(neighbours_df, data_dir):
    similar_pairs = get_sorted_rows(run_sql(search_sql.ALL_SIMILAR_SUMMARIES, data_dir))
    expected_scores = {
        (doc_id, other_id): score for doc_id, other_id, score, _ in similar_pairs
    }
    expected_pairs = {
        (doc_id, other_id) for doc_id, other_id, _, rank in similar_pairs if rank <= 10
    }
    rows = sorted(
        get_sorted_rows(neighbours_df),
        key=lambda row: (row[0], -round(row[3], 6), row[1]),
    )
    ranks = {}
    for doc_id, other_id, rank, score in rows:
        ranks[doc_id] = ranks.get(doc_id, 0) + 1
        assert score == pytest.approx(expected_scores[doc_id, other_id], abs=1e-9)
        assert rank == ranks[doc_id] <= 10
    assert expected_pairs and expected_pairs == {row[:2] for row in rows}


def test_neighbours_match_sql_on_sample_data(spark, medium_dir):
    assert_valid_nearest_neighbours(
        search.similar_movies_approx(spark, medium_dir), medium_dir
    )


def test_neighbours_with_many_exact_and_near_duplicates(spark, tmp_path, tight_limits):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    original = rng.sample(words, 20)
    near_duplicates = [
        [rng.choice([word] * 5 + [rng.choice(words)]) for word in original]
        for _ in range(40)
    ]
    unrelated = [rng.choices(words, k=rng.choice([1, 2, 20])) for _ in range(60)]
    texts = [original] * 50 + [original[::-1], [], []] + near_duplicates + unrelated
    rng.shuffle(texts)
    lines = [(i, "1\t" + " ".join(text)) for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, plot_lines=lines)
    docs_df = search.documents(read_table(spark, data_dir, "plot_lines"))
    assert_valid_nearest_neighbours(nearest_neighbours(docs_df), data_dir)


def test_neighbours_that_share_only_common_terms(spark, tmp_path):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    lines = [(i, "1\t" + " ".join(rng.choices(words, k=12))) for i in range(80)]
    data_dir = write_tables(tmp_path, plot_lines=lines)
    assert_valid_nearest_neighbours(
        search.similar_movies_approx(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("longest", [0, 20_000])
def test_finds_common_term_neighbours_when_most_documents_have_unique_terms(
    spark, tmp_path, longest
):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    texts = [
        rng.choices(words, k=12) + [f"u{i}x{j}" for j in range(6)] for i in range(8_000)
    ]
    texts += [rng.choices(words, k=12) for _ in range(40)] + [
        [f"v{j}" for j in range(longest)]
    ]
    doc_freq = Counter(word for text in texts for word in set(text))
    common_term_vectors = np.zeros((len(texts), len(words)))
    for vector, text in zip(common_term_vectors, texts):
        idf = {
            word: math.log((1 + len(texts)) / (1 + doc_freq[word])) + 1 for word in text
        }
        weights = {word: tf * idf[word] for word, tf in Counter(text).items()}
        vector += [weights.get(word, 0) for word in words]
        vector /= math.hypot(*weights.values()) or 1
    expected = set()
    for i, vector in enumerate(common_term_vectors):
        scores = common_term_vectors @ vector
        candidates = sorted(
            (-round(scores[j], 6), j) for j in np.flatnonzero(scores >= 0.5)
        )
        expected.update([(i, j) for _, j in candidates if j != i][:10])
    lines = [(i, "1\t" + " ".join(text)) for i, text in enumerate(texts)]
    neighbours_df = search.similar_movies_approx(
        spark, write_tables(tmp_path, plot_lines=lines)
    )
    assert (
        len(expected) > 100
        and {row[:2] for row in get_sorted_rows(neighbours_df)} == expected
    )


def test_dissimilar_pairs_sharing_one_term_are_not_materialized(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, purpose):
        table = Stored(df, purpose)
        row_counts.append(table.rows)
        return table

    monkeypatch.setattr("corvane.operators.search.neighbours.Stored", materialize_spy)
    texts = [(i, f"own{i}" + f" theme{i % 2}" * 3) for i in range(400)]
    neighbours_df = nearest_neighbours(
        local_table(spark, texts, "doc_id long, text string")
    )
    assert neighbours_df.isEmpty() and max(row_counts) <= len(texts)
