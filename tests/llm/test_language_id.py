import random
import zlib

import pytest

from corvane.llm import jobs
from corvane.llm.language_id import identify_languages, fit_language_profiles
from corvane.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_ROWS, table, add_conflicting_columns

EXAMPLE_SCHEMA = "lang string, text string"
# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka ma ta ri no", "bb": "ül ßen ör sch ta", "cc": "жи ло вер ны ка"}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(1, 4)
    ]
    invalid_rows = [
        (None, generate_text("aa", 50)),
        ("dd", None),
        ("dd", "123"),
        ("aa", ""),
    ]
    return fit_language_profiles(
        add_conflicting_columns(
            table(spark, rows + invalid_rows, EXAMPLE_SCHEMA), "bucket", "n"
        )
    )


def test_held_out_accuracy(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    rows = jobs.document_languages(spark, medium_dir).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs_df.count() and sum(is_correct) >= 0.97 * len(is_correct)


def test_detects_languages_and_proportions_in_mixed_text(spark, profiles):
    mixtures = [
        {"bb": 100},
        {"aa": 70, "cc": 30},
        {"cc": 50, "bb": 30, "aa": 20},
        {"aa": 500, "bb": 1},
    ]
    rows = [
        (n, " ".join(generate_text(*part) for part in mix.items()))
        for n, mix in enumerate(mixtures)
    ]
    predictions = (
        identify_languages(table(spark, rows), profiles).orderBy("doc_id").collect()
    )
    expected = [
        {"bb": 1},
        {"aa": 0.7, "cc": 0.3},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
        {"aa": 1},
    ]
    for row, proportions in zip(predictions, expected):
        assert [entry.lang for entry in row.languages] == list(proportions)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == row.languages[0].lang
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.02)


def test_handles_edge_case_rows(spark, small_batches, profiles):
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "́ ½")]), "score", "lang_pred"
    )
    predictions = identify_languages(docs_df, profiles).collect()
    assert (
        profiles.languages == list(SYLLABLES)
        and len(predictions) == len(EDGE_CASE_ROWS) + 1
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_tie_breaks_alphabetically_and_halves_score(spark):
    identical_profiles = fit_language_profiles(
        table(spark, [("y", "abc"), ("x", "abc")], EXAMPLE_SCHEMA)
    )
    row = identify_languages(table(spark, [(1, "abc")]), identical_profiles).first()
    assert (row.lang_pred, row.score) == ("x", pytest.approx(0.5))


def test_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(table(spark, [], EXAMPLE_SCHEMA))
    assert identify_languages(table(spark, [(1, "abc")]), empty_profiles).first()[
        2:4
    ] == ("und", 0)
    assert identify_languages(table(spark, []), profiles).collect() == []
