from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from corvane import workspace
from corvane.concurrency import run_concurrently
from corvane.plans import routes
from corvane.sources.csv_files import write_csv
from corvane.sources.tables import read_table, write_table
from tests.support import list_materialized_tables, get_physical_plan


def test_tables_are_materialized_in_configured_directory(spark):
    tables_before = list_materialized_tables(spark)
    table = workspace.Stored(spark.range(10), "numbers", largest=F.max("id"))
    assert (table.rows, table["largest"], table.frame.count()) == (10, 9, 10)
    assert len(list_materialized_tables(spark) - tables_before) == 1
    table.release()
    assert list_materialized_tables(spark) == tables_before


def test_bucketed_table_aggregates_without_shuffle_and_restores_session_state(spark):
    state_before = (
        list_materialized_tables(spark),
        spark.catalog.listTables(),
        spark.conf.getAll,
    )
    with workspace.short_lived_shuffles(spark):
        table = workspace.BucketedTable(
            spark.range(30).selectExpr("id % 3 AS key"), "keys", "key", 4
        )
    counts_df = table.frame.groupBy("key").count()
    assert sorted(counts_df.collect()) == [(0, 10), (1, 10), (2, 10)]
    assert "Exchange" not in get_physical_plan(counts_df)
    table.release()
    assert (
        list_materialized_tables(spark),
        spark.catalog.listTables(),
        spark.conf.getAll,
    ) == state_before


def test_session_can_train_mllib_model_after_job(spark, small_dir):
    assert not routes.airport_pagerank(spark, small_dir).isEmpty()
    rows = [(float(x > 2), Vectors.dense([x])) for x in range(6)]
    train_df = spark.createDataFrame(rows, ["label", "features"])
    scored_rows = (
        LogisticRegression(maxIter=5).fit(train_df).transform(train_df).collect()
    )
    assert all(row.prediction == row.label for row in scored_rows)


def test_job_cleans_up_intermediate_tables(spark, odd_dir, tmp_path):
    write_csv(read_table(spark, odd_dir, "flight_segments"), str(tmp_path))
    tables_before = list_materialized_tables(spark)
    assert not routes.report_route_graph(
        spark, str(tmp_path), multi_line=True
    ).isEmpty()
    assert len(list_materialized_tables(spark) - tables_before) == 1


def test_cleanup_removes_only_temporary_tables_created_in_scope(spark, tmp_path):
    def materialize(name_prefix):
        return workspace.Stored(spark.range(3), name_prefix)

    materialize("earlier")
    tables_before = list_materialized_tables(spark)
    with workspace.cleaned_up(spark), ThreadPoolExecutor() as unrelated_pool:
        unrelated_pool.submit(materialize, "unrelated").result()
        (scoped_table,) = run_concurrently(spark, [lambda: materialize("inside")])
        result_df = write_table(scoped_table.frame, str(tmp_path / "kept"))
    assert [
        path.name.split("-")[0]
        for path in list_materialized_tables(spark) ^ tables_before
    ] == ["unrelated"]
    assert result_df.count() == 3


def test_result_of_drops_intermediates_and_keeps_result_until_scope_exit(spark):
    def get_even_ids():
        return workspace.Stored(spark.range(10), "step").frame.filter("id % 2 = 0")

    def materialize_then_fail():
        get_even_ids()
        raise LookupError

    tables_before = list_materialized_tables(spark)
    with workspace.cleaned_up(spark):
        result = workspace.Stored.result_of(spark, get_even_ids, "result")
        with pytest.raises(LookupError):
            workspace.Stored.result_of(spark, materialize_then_fail, "nothing")
        assert [
            path.name.split("-")[0]
            for path in list_materialized_tables(spark) - tables_before
        ] == ["result"]
        assert result.rows == 5
    assert list_materialized_tables(spark) == tables_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
