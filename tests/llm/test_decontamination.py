import random
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corvane.llm import jobs
from corvane.llm.decontamination import MatchConfig, find_leaks
from corvane.llm.support.cgk import substring_edit_distance
from corvane.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_job_finds_all_exact_matches_and_respects_edit_threshold(spark, medium_dir):
    def read_tokens(table_name, id_col):
        rows = (
            read_corpus_table(spark, medium_dir, table_name)
            .select(id_col, "text")
            .collect()
        )
        return {row_id: re.findall(r"[^\W_]+", text.lower()) for row_id, text in rows}

    docs = read_tokens("documents", "doc_id")
    items = read_tokens("benchmark", "item_id")
    rows = jobs.benchmark_leaks(spark, medium_dir).collect()
    matches = {
        (row.doc_id, item_id): edits
        for row in rows
        for item_id, edits in zip(row.item_ids, row.edits)
    }
    texts = {doc_id: f" {' '.join(words)} " for doc_id, words in docs.items()}
    passages = {item_id: f" {' '.join(words)} " for item_id, words in items.items()}
    exact_matches = {
        (doc_id, item_id)
        for item_id in items
        for doc_id in docs
        if passages[item_id] in texts[doc_id]
    }
    assert len(rows) == len(docs) and exact_matches and exact_matches <= set(matches)
    for (doc_id, item_id), edits in matches.items():
        assert (
            edits
            == reference_edit_distance(items[item_id], docs[doc_id])
            <= 0.15 * len(items[item_id])
        )


def test_recall_at_max_edit_distance(spark):
    rng, config = random.Random(4), MatchConfig()
    sizes = [8, 14, 21, 39, 59, 64, 65, 300]
    items = [(n, random_text(size, 500 + n, 100_000)) for n, size in enumerate(sizes)]
    rows = []
    for doc_id in range(400):
        passage = items[doc_id % len(items)][1].split()
        for _ in range(config.max_edits(len(passage))):
            position = rng.randrange(len(passage))
            n_old, n_new = rng.choice([(1, 1), (0, 1), (1, 0)])
            passage[position : position + n_old] = ["edited"] * n_new
        prefix, suffix = (
            random_text(rng.choice([0, 40]), rng.random()) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {' '.join(passage)} {suffix}"))
    result = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA)).collect()
    assert all(
        leak.item_id == row.doc_id % len(items) for row in result for leak in row.leaks
    )
    assert sum(row.contaminated for row in result) >= config.recall * len(rows)


@pytest.mark.parametrize(
    "n_old, n_new, where", [(1, 0, 0.0), (1, 0, 0.25), (1, 0, 0.5), (0, 1, 0.5)]
)
def test_recall_with_phrase_deletion_or_insertion(spark, n_old, n_new, where):
    config = MatchConfig()
    sizes = [27, 47, 50, 60] * 50
    items = [(n, random_text(size, 2_000 + n, 100_000)) for n, size in enumerate(sizes)]
    rows = []
    for n, text in items:
        passage, n_edits = text.split(), config.max_edits(sizes[n])
        position = round(where * (len(passage) - n_old * n_edits))
        passage[position : position + n_old * n_edits] = [
            f"edited{k}" for k in range(n_new * n_edits)
        ]
        padding = random_text(40 if n % 3 else 0, n)
        rows.append((n, f"{padding} {' '.join(passage)} {padding}"))
    result = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA)).collect()
    assert all(leak.item_id == row.doc_id for row in result for leak in row.leaks)
    assert sum(row.contaminated for row in result) >= config.recall * len(rows)


def test_handles_edge_cases_with_multi_block_benchmark(spark, small_batches):
    question = (
        "Which café on the Rue Neuve first served crêpes to the king, and in what year?"
    )
    null_id_text = "one two three four five six seven eight nine ten"
    items = [
        (1, question),
        (1, question),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "?!"),
    ]
    edited_question = question.replace("king", "queen")
    leaks_by_doc = {
        (1, question.upper().replace(" ", " — ")): [(1, 0)],
        (2, f"{random_text(30_000, 1)} {edited_question}\n{null_id_text}"): [
            (None, 0),
            (1, 1),
        ],
        (3, question[:40]): [],
        (4, question[40:]): [],
        (None, null_id_text): [(None, 0)],
    }
    docs = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, *leaks_by_doc]),
        "leaks",
        "contaminated",
        "item_id",
    )
    result = find_leaks(
        docs, table(spark, items, ITEM_SCHEMA), index_bytes=50
    ).collect()
    expected = [
        (*row, leaks_by_doc.get(row, [])) for row in [*EDGE_CASE_ROWS, *leaks_by_doc]
    ]
    assert_same_rows(
        [(r.doc_id, r.text, list(map(tuple, r.leaks))) for r in result], expected
    )
    assert all(
        row.contaminated == bool(row.leaks) and row.item_id == "mine" for row in result
    )


def test_short_items_require_exact_match(spark):
    # These questions are synthetic test data.
    items = [
        (1, "Who founded Velmora?"),
        (2, "Quillwortish"),
        (3, "Is a tarn as deep as fjords?"),
    ]
    leaks_by_doc = {
        (1, "He asked: WHO founded  Velmora, and when?"): [(1, 0)],
        (2, "who founded Velmoras"): [],
        (3, "who founded"): [],
        (4, "Velmora"): [],
        (5, "quillwortish"): [(2, 0)],
        (6, f"{random_text(50, 1)} is a tarn as deep as fjords"): [(3, 0)],
        (7, "Is a tarn as deep as seas?"): [],
    }
    result = find_leaks(
        table(spark, list(leaks_by_doc)), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert {
        (row.doc_id, row.text): list(map(tuple, row.leaks)) for row in result
    } == leaks_by_doc


def test_finds_items_in_text_without_spaces(spark):
    # These sentences are synthetic test data.
    thai = "แมวสีดำนอนอยู่บนหลังคาบ้านของใคร"
    kana = "くろいネコはだれのうちでねていますか"
    rows = [
        (1, f"เขาถามว่า{thai}กันแน่"),
        (2, f"では{kana}ときいた"),
        (3, kana.replace("く", "し")),
    ]
    docs = table(spark, [*rows, (4, thai[:12] + kana[:9])])
    result = find_leaks(docs, table(spark, [(1, thai), (2, kana)], ITEM_SCHEMA))
    expected = [(1, [1], [0]), (2, [2], [0]), (3, [2], [1]), (4, [], [])]
    assert_same_rows(result.select("doc_id", "leaks.item_id", "leaks.edits"), expected)


def test_min_chars_skips_short_items_with_warning_and_is_configurable(spark):
    docs = table(spark, [(1, "oh yes it is")])
    items = table(spark, [(7, "Yes!")], ITEM_SCHEMA)
    with pytest.warns(UserWarning, match=r"not searched for: \[7\]"):
        assert not find_leaks(docs, items).first().contaminated
    assert find_leaks(docs, items, MatchConfig(min_chars=1)).first().contaminated


def test_multi_block_benchmark_does_not_materialize_corpus(spark):
    items = [(n, random_text(30, 700 + n, 100_000)) for n in range(12)]
    rows = [
        (n, f"{random_text(8_000, n, 100_000)} {items[n % 12][1]}") for n in range(40)
    ]
    docs = table(spark, rows)
    benchmark = table(spark, items, ITEM_SCHEMA)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/*.parquet"))
    result = find_leaks(docs, benchmark, index_bytes=700).select(
        "doc_id", "leaks.item_id"
    )
    assert_same_rows(result, [(n, [n % 12]) for n in range(40)])
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.glob("*/*.parquet")) - files_before
    )
    assert bytes_written < 0.01 * sum(len(text) for _, text in rows)


def test_shared_template_alone_is_not_flagged_as_leak(spark):
    template = random_text(60, 800, 100_000)
    items = [(n, f"{template} {random_text(60, 900 + n, 100_000)}") for n in range(300)]
    rows = [
        (n, items[n][1] if n % 2 else f"{template} {random_text(60, n)}")
        for n in range(20)
    ]
    result = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    expected = [(n, [n] if n % 2 else []) for n in range(20)]
    assert_same_rows(result.select("doc_id", "leaks.item_id"), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    docs = table(spark, [(1, random_text(20, 1))])
    items = table(spark, [(1, random_text(20, 1))], ITEM_SCHEMA)
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).first().leaks == []
