from itertools import cycle

import pytest

import corpus_pipeline
from corvane.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, table, add_conflicting_columns, tokenise
from tests.llm.test_language_id import generate_text
from tests.support import list_materialized_tables

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("aa", 20, seed=-100)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic documents. Each one with an id of 100 or more targets a specific stage."""
    rows = {
        n: (generate_text(lang, 200, n), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 4)
    }
    duplicate_passage = " ".join(tokenise(rows[0][0])[20:90])
    return rows | {
        100: ("1234 5678", "aa"),
        101: (
            " ".join(generate_text(lang, 40, 101) for lang in ("aa", "bb", "cc")),
            None,
        ),
        102: (rows[3][0].upper(), "aa"),
        103: (f"{generate_text('aa', 100, 103)}\n{duplicate_passage}", "aa"),
        104: (f"{generate_text('aa', 100, 104)} {QUESTION}", "aa"),
        105: (generate_text("bb", 100, 105), None),
        106: (duplicate_passage, "aa"),
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, planted):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, "crawl", len(text))
        for doc_id, (text, lang) in planted.items()
    ]
    table(spark, rows, DOC_SCHEMA).write.parquet(table_path(corpus_dir, "documents"))
    items = table(spark, [(1, QUESTION)], "item_id long, text string")
    items.write.parquet(table_path(corpus_dir, "benchmark"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, data_dir, planted, tmp_path):
    source, *filter_stages, _ = (
        corpus_pipeline.run_into(spark, data_dir, tmp_path).sort("step").collect()
    )
    schema, rows, removed_ids = spark.read.parquet(source.location).dtypes, planted, []
    for stage in filter_stages:
        docs = spark.read.parquet(stage.location)
        previous_rows, rows = rows, {row.doc_id: row for row in docs.collect()}
        removed_ids.append(sorted(previous_rows.keys() - rows.keys()))
        assert docs.dtypes == schema and stage.n_rows == len(rows)
    assert removed_ids == [[100, 101], [102], [106], [104]]
    assert rows.pop(103)[1::3] == (
        text := generate_text("aa", 100, 103) + "\n",
        len(text),
    )
    assert rows[105].lang == "bb"
    assert all(row.text == planted[doc_id][0] for doc_id, row in rows.items())


def test_pipeline_mixes_retained_documents_and_deletes_intermediate_tables(
    spark, data_dir
):
    tables_before = list_materialized_tables(spark)
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len(list_materialized_tables(spark) - tables_before) == 1
    assert {row.lang for row in mixed_rows} == {"aa", "bb", "cc"}
    assert {row.doc_id for row in mixed_rows} <= {*range(12), 103, 105}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    langs = cycle(["aa", None])
    sources = cycle([None, "a", "b"])
    rows = [(*row, next(langs), next(sources), None) for row in EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        table(spark, rows, DOC_SCHEMA), "score", "n_removed", "leaks", "domain"
    )
    output_rows = stage(spark, docs, data_dir).collect()
    assert output_rows and {row.doc_id for row in output_rows} <= {
        row[0] for row in rows
    }
    assert stage(spark, table(spark, [], DOC_SCHEMA), data_dir).collect() == []
