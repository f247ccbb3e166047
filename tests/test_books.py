import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from corvane import settings
from corvane.operators.books import entities, passages
from corvane.plans import books, books_sql
from corvane.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, configured, get_sorted_rows, run_sql

# Synthetic fragments that place names, punctuation and whitespace at every kind of line boundary.
FRAGMENTS = [
    "Ana",
    "Bo",
    "Ana",
    "Éz",
    "of",
    "O'",
    "St.",
    ".",
    "!",
    ",",
    "-",
    "7",
    "\U00020000",
]
NAMES = [
    "Ana",
    "Ana Ana",
    "Ana Bo",
    "Bo Ana Bo",
    "Bo of Éz",
    "O'Bo",
    "St. Ana",
    "-Bo",
    "Éz ",
    " 7",
]


@pytest.fixture(scope="module")
def library() -> dict[int, list[str]]:
    rng = random.Random(5)

    def generate_line() -> str:
        parts = rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 1, 2, 3, 6]))
        separators = [" "] * 6 + ["", "  "]
        return "".join(rng.choice(separators) + part for part in parts).removeprefix(
            " "
        )

    books_by_id = {
        book_id: [generate_line() for _ in range(size)]
        for book_id, size in enumerate([400, 60, 1])
    }
    return books_by_id | {7: ["Ana"] * 31, 8: ["Bo of", "Éz"]}


@pytest.fixture(scope="module")
def library_dir(library, tmp_path_factory) -> str:
    lines = [
        (book_id, i + 50 * (i // 7), line)
        for book_id, book_lines in library.items()
        for i, line in enumerate(book_lines)
    ]
    random.Random(1).shuffle(lines)
    names = [(name, None) for name in [*NAMES, "Ana", ""]]
    return write_tables(
        tmp_path_factory.mktemp("library"), book_lines=lines, known_names=names
    )


@pytest.fixture(params=[1, 5])
def short_blocks(spark, request):
    with configured(spark, {settings.BLOCK_LINES: request.param}):
        yield


def test_passages_reconstruct_books_and_have_bounded_length(
    spark, library, library_dir, short_blocks
):
    passages_df = passages.passages(
        read_table(spark, library_dir, "book_lines"), ["[.,!]"]
    )
    rows = sorted(passages_df.select("book_id", "passage_no", "text").collect())
    for book_id, lines in library.items():
        assert (
            "".join(row.text for row in rows if row.book_id == book_id)
            == "\n".join(lines) + "\n"
        )
    assert max(len(row.text) for row in rows) < 200


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (books.book_entity_mentions, books_sql.BOOK_ENTITY_MENTIONS),
        (books.book_sentence_tokens, books_sql.BOOK_SENTENCE_TOKENS),
        (books.entity_pair_counts, books_sql.ENTITY_PAIR_COUNTS),
    ],
    ids=["mentions", "tokens", "pairs"],
)
def test_block_boundaries_do_not_affect_results(
    spark, library_dir, short_blocks, job, statement
):
    assert_same_rows(job(spark, library_dir), run_sql(statement, library_dir))


def expected_name_counts(texts, names) -> list[tuple]:
    counts_per_book = [
        Counter(brute_force.find_known_mentions(text, names)) for text in texts
    ]
    totals = sum(counts_per_book, Counter())
    return [
        (name, n, sum(name in counts for counts in counts_per_book))
        for name, n in totals.items()
    ]


def test_known_names_use_leftmost_longest_match(
    spark, library, library_dir, short_blocks
):
    expected = expected_name_counts(
        [" ".join(lines) for lines in library.values()], NAMES
    )
    assert_same_rows(books.known_name_counts(spark, library_dir), expected)


def test_known_name_counts_match_reference_on_sample_data(spark, small_dir):
    texts = run_sql(books_sql.BOOK_TEXTS, small_dir)["text"].to_pylist()
    names = set(run_sql("FROM known_names", small_dir)["entity"].to_pylist())
    assert_same_rows(
        books.known_name_counts(spark, small_dir), expected_name_counts(texts, names)
    )


def test_long_mention_is_not_split(spark):
    lines_df = spark.range(20_000).selectExpr(
        "1L AS book_id", "id AS line_no", "'Ana Bo' AS line"
    )
    assert get_sorted_rows(entities.mentions(lines_df).select(F.length("entity"))) == [
        (7 * 20_000 - 1,)
    ]


def test_passage_length_is_bounded_without_lowercase_words_or_sentence_boundaries(
    spark, monkeypatch
):
    lines_df = spark.range(20_000).selectExpr(
        "1L AS book_id", "id AS line_no", "'Ana-Bo' AS line"
    )
    max_lengths = []

    def passages_spy(book_lines, cuts, keep):
        passages_df = passages.passages(book_lines, cuts, [*keep, "text"])
        max_lengths.extend(passages_df.agg(F.max(F.length("text"))).first())
        return passages_df

    monkeypatch.setattr(entities, "passages", passages_spy)
    assert get_sorted_rows(entities.count_mentions(entities.mentions(lines_df))) == [
        ("Bo Ana", 19_999, 1)
    ]
    assert max_lengths[0] <= 7 * settings.get_block_lines(spark)


def test_frequent_entity_estimates_are_within_error_bounds(spark):
    entity_expr = "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 600 = 1 THEN 'Warm' "
    entity_expr += "WHEN id % 2400 = 2 THEN 'Cool' ELSE string(id) END AS entity"
    rows = entities.frequent_entities(
        spark.range(600_000).selectExpr(entity_expr)
    ).collect()
    assert {row.entity: row.n_estimate for row in rows} == pytest.approx(
        {"Hot": 200_000, "Warm": 1_000}, abs=300
    )
    assert {row.n_total for row in rows} == {600_000}


def test_frequent_entity_estimates_are_exact_for_small_input(spark, odd_dir):
    query = f"""SELECT entity, n AS n_estimate, (sum(n) OVER ())::BIGINT AS n_total
                FROM ({books_sql.RANKED_ENTITY_COUNTS})"""
    assert_same_rows(
        books.frequent_entities_approx(spark, odd_dir), run_sql(query, odd_dir)
    )


def test_counts_entities_from_text_files(spark, library, library_dir, tmp_path):
    for book_id, lines in library.items():
        (tmp_path / f"book {book_id}.txt").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        counts_df = books.count_book_entities(spark, str(tmp_path))
    assert_same_rows(counts_df, run_sql(books_sql.RANKED_ENTITY_COUNTS, library_dir))


def test_count_book_entities_raises_on_recount_mismatch(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        books, "RECOUNT", "SELECT entity, 1L AS n FROM {found} GROUP BY 1"
    )
    with pytest.raises(RuntimeError, match="differ"):
        books.count_book_entities(spark, f"{odd_dir}/book_lines.parquet")


def test_custom_model_receives_each_word_exactly_once(
    spark, library, library_dir, tight_limits
):
    def load_model():
        return lambda texts: [text.split() for text in texts]

    counts_df = books.book_entity_counts_pretrained(spark, library_dir, load_model)
    word_counts = Counter(
        word for lines in library.values() for word in " ".join(lines).split()
    )
    ranked = sorted(word_counts.items(), key=lambda item: (-item[1], item[0]))
    assert_same_rows(
        counts_df, [(*item, rank) for rank, item in enumerate(ranked, start=1)]
    )


def test_learned_lexicon_distinguishes_names_from_sentence_initial_words(
    spark, tmp_path
):
    lines = [
        "Then Orra met Mira Tolk, and then Mira",
        "Tolk ran. Then they saw Orra. Orra hid.",
    ]
    data_dir = write_tables(
        tmp_path, book_lines=[(1, i, line) for i, line in enumerate(lines)]
    )
    counts_df = books.book_entity_counts_pretrained(spark, data_dir)
    assert_same_rows(counts_df, [("Orra", 3, 1), ("Mira Tolk", 2, 2)])


def test_lexicon_over_broadcast_limit_retains_all_names(spark, tmp_path, tight_limits):
    names = ["N" + "".join(letters) for letters in product("abcdefg", repeat=3)]
    lines = [(1, i, f"we saw {name} there.") for i, name in enumerate(names)]
    data_dir = write_tables(tmp_path, book_lines=lines)
    with configured(spark, {settings.BROADCAST_ROWS: 10}):
        counts_df = books.book_entity_counts_pretrained(spark, data_dir)
        assert_same_rows(
            counts_df, [(name, 1, rank) for rank, name in enumerate(names, start=1)]
        )


def test_saved_model_tags_entities_in_text_files(spark, odd_dir, tmp_path):
    (tmp_path / "book.txt").write_text("so Orra met Ana\nBo, and Orra left.\n")
    counts_df = books.count_book_entities(
        spark, str(tmp_path), f"{odd_dir}/entity_model.parquet"
    )
    assert_same_rows(counts_df, [("Orra", 2, 1), ("Ana Bo", 1, 2)])


def test_custom_model_is_evaluated_against_custom_threshold(spark, odd_dir):
    def load_model():
        return lambda texts: [["Orra"] * text.count("Orra") for text in texts]

    scores_df = books.entity_model_scores(spark, odd_dir, load_model, floor=0.5)
    assert_same_rows(scores_df, [(5, 3, 2, 2 / 3, 0.4, 0.5, True)])
