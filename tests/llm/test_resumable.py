from pathlib import Path

import pytest

from corvane.llm.resumable import run_resumably
from corvane.sources.tables import table_path
from tests.llm.corpora import table
from tests.support import assert_same_rows, get_file_mtimes

ROWS = [(1, "é"), (2, "two"), (2, "two"), (3, None), (4, ""), (None, "no id")]


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    raise ConnectionError


def sizes(report):
    return report.select("step", "stage", "reused", "n_rows", "n_bytes")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, ROWS).write.parquet(table_path(corpus_dir, "documents"))
    return str(corpus_dir)


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    with pytest.raises(ConnectionError):
        run_resumably(
            spark,
            [("a", make_filter_stage("doc_id > 0")), ("b", failing)],
            data_dir,
            tmp_path,
        )
    # Simulate a partial write left behind by a killed application.
    partial_dir = tmp_path / "a" / "b" / "attempt-0"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_bytes(b"PAR")
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.is_file()
    }

    report = run_resumably(
        spark,
        [("a", failing), ("b", make_filter_stage("text > ''"))],
        data_dir,
        tmp_path,
    )
    expected = [(0, "input", True, 6, 13), (1, "a", True, 5, 8), (2, "b", False, 3, 8)]
    assert_same_rows(sizes(report), expected)
    assert_same_rows(
        spark.read.parquet(report.filter("step = 2").first().location), ROWS[:3]
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_output_is_not_reused_when_upstream_stages_differ(spark, data_dir, tmp_path):
    last_stage = ("last", make_filter_stage("true"))
    drop_all_report = run_resumably(
        spark, [("none", make_filter_stage("false")), last_stage], data_dir, tmp_path
    )
    assert_same_rows(
        sizes(drop_all_report).filter("step = 2"), [(2, "last", False, 0, 0)]
    )
    keep_all_report = run_resumably(
        spark, [("all", make_filter_stage("true")), last_stage], data_dir, tmp_path
    )
    assert_same_rows(
        sizes(keep_all_report).filter("step = 2"), [(2, "last", False, 6, 13)]
    )
    assert all(Path(row.location).exists() for row in drop_all_report.collect())
