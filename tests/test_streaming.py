import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corvane.plans import books_sql, prices_sql, routes_sql, search_sql, tweets_sql
from corvane.sources.tables import local_table, stream_table
from corvane.streaming import (
    books,
    final_states_sql,
    prices,
    routes,
    search,
    trend_feed,
    tweets,
)
from corvane.streaming.runner import Target
from corvane.streaming.sinks import BatchTable, stream_to_table
from tests import brute_force
from tests.odd_tables import EDGE_CASE_ROWS, write_tables
from tests.support import assert_same_rows, get_sorted_rows, run_sql, load_valid_bars

HEADER = "Date,Open,High,Low,Close,Volume,Name\n"


@pytest.fixture
def target(tmp_path) -> Target:
    return Target(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def delete_checkpoint_commit(checkpoint_dir: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between its write and commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(checkpoint_dir, "commits", name).unlink(missing_ok=True)


def run_with_crash_recovery(spark, tmp_path, target, job, table_name):
    """Stream part of the edge-case rows, delete that batch's commit, add the rest and resume."""
    rows = random.Random(8).sample(
        EDGE_CASE_ROWS[table_name], len(EDGE_CASE_ROWS[table_name])
    )
    if table_name == "book_lines":
        initial_rows, remaining_rows = (
            [row for row in rows if (row[0] == 1) == is_first]
            for is_first in (True, False)
        )
    else:
        initial_rows = rows[::2]
        remaining_rows = rows[1::2]
    data_dir = write_tables(
        tmp_path / "data", **(EDGE_CASE_ROWS | {table_name: initial_rows})
    )
    job(spark, data_dir, target)
    delete_checkpoint_commit(target.checkpoint, 0)
    write_tables(tmp_path / "data", **{table_name: remaining_rows})
    result_df = job(spark, data_dir, target)
    assert not spark.streams.active
    return result_df


FINAL_STATE_SQL_BY_JOB = {
    prices.stream_latest_bars: ("price_bars", final_states_sql.LATEST_BARS),
    prices.stream_monthly_trends: ("price_bars", final_states_sql.MONTHLY_TRENDS),
    tweets.stream_daily_rating_accuracy: (
        "tweets",
        final_states_sql.DAILY_RATING_ACCURACY,
    ),
    routes.stream_airport_degrees: ("flight_segments", routes_sql.AIRPORT_DEGREES),
    books.stream_entity_counts: ("book_lines", books_sql.ENTITY_COUNTS_WITH_BOOKS),
    search.stream_index_upsert: ("plot_lines", final_states_sql.CURRENT_MOVIE_INDEX),
    search.stream_search_answers: (
        "search_lines",
        search_sql.COSINE_HITS_OF_ALL_QUERIES,
    ),
}


@pytest.mark.parametrize("job", FINAL_STATE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_final_state_is_independent_of_order_batching_and_crashes(
    spark, odd_dir, tmp_path, target, job
):
    table_name, expected_sql = FINAL_STATE_SQL_BY_JOB[job]
    result_df = run_with_crash_recovery(spark, tmp_path, target, job, table_name)
    assert_same_rows(result_df, run_sql(expected_sql, odd_dir))


def test_tweets_are_scored_exactly_once_by_same_model(spark, odd_dir, tmp_path, target):
    scored_df = run_with_crash_recovery(
        spark, tmp_path, target, tweets.stream_sentiment_scoring, "tweets"
    )
    expected = run_sql(tweets_sql.TWEETS_WITH_TEXT, odd_dir)
    assert_same_rows(scored_df.drop("prediction", "confidence"), expected)
    results = {
        (row.text.lower(), row.prediction, row.confidence)
        for row in scored_df.collect()
    }
    assert len(results) == len({text for text, _, _ in results})
    assert all(0.25 <= confidence <= 1 for _, _, confidence in results)


def test_bars_are_scored_by_tree_trained_on_first_delivery(spark, tmp_path, target):
    for deliveries in ([2], [1, 3]):
        new_bars = [bar for bar in EDGE_CASE_ROWS["price_bars"] if bar[1] in deliveries]
        data_dir = write_tables(tmp_path / "data", price_bars=new_bars)
        scored_df = prices.stream_tree_scoring(spark, data_dir, target)
    bars = load_valid_bars(data_dir)
    nodes = brute_force.tree([bar.point for bar in bars if bar.delivery_no == 2])
    expected_by_id = {
        bar.arrival_id: (bar.trend, brute_force.find_leaf(nodes, bar.point).majority)
        for bar in bars
    }
    arrival_ids = [bar[0] for bar in EDGE_CASE_ROWS["price_bars"]]
    assert_same_rows(
        scored_df,
        [
            (arrival_id, *expected_by_id.get(arrival_id, (None, None)))
            for arrival_id in arrival_ids
        ],
    )


def test_index_upsert_ignores_stale_version(spark, tmp_path, target):
    for line in ((9, "1\tnew plot"), (2, "1\told plot")):
        data_dir = write_tables(tmp_path / "data", plot_lines=[line], stop_words=[])
        index_df = search.stream_index_upsert(spark, data_dir, target)
    assert get_sorted_rows(index_df.select("term", "idf")) == [
        ("new", 0.0),
        ("plot", 0.0),
    ]


def test_manifest_lists_committed_files(spark, odd_dir, tmp_path, target):
    manifest_df = run_with_crash_recovery(
        spark, tmp_path, target, trend_feed.trend_sink_manifest, "price_bars"
    )
    counts_sql = f"""SELECT delivery_no, count(*) AS n_rows, sum(trend)::BIGINT AS n_rising
                 FROM ({prices_sql.BARS_WITH_TREND}) GROUP BY 1"""
    assert_same_rows(
        manifest_df.drop("n_files", "size_bytes"), run_sql(counts_sql, odd_dir)
    )
    for row in manifest_df.collect():
        files = list(
            Path(target.output, f"delivery_no={row.delivery_no}").glob("*.csv")
        )
        assert (row.n_files, row.size_bytes) == (
            len(files),
            sum(f.stat().st_size for f in files),
        )


def test_feed_reads_one_file_per_batch_and_resumes_from_checkpoint(
    spark, tmp_path, target
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    paths = str(feed_dir), target.output, target.checkpoint
    (feed_dir / "a.csv").write_text(f'{HEADER}d1,1,,,2,,A\nd2,2,,,1,,"B, Inc."\n')
    (feed_dir / "b.csv").write_text(f"{HEADER}d3,1,,,1,,A\nd4,,,,1,,A\nd5,1,,,NaN,,\n")
    bars_df = trend_feed.label_price_files(spark, *paths, interval="100 milliseconds")
    assert get_sorted_rows(bars_df.select("bar_date", "ticker", "trend")) == [
        ("d1", "A", 1),
        ("d2", "B, Inc.", 0),
        ("d3", "A", 0),
        ("d4", "A", None),
        ("d5", None, 0),
    ]
    assert len(list(Path(target.checkpoint, "commits").glob("[0-9]*"))) == 2

    committed_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(target.output).glob("*.csv")
    }
    Path(target.output, "part-of-a-failed-batch.csv").write_text("d9,1,,,2,,A,1\n")
    (feed_dir / "c.csv").write_text(f"{HEADER}d1,1,,,2,,A\n")
    os.utime(feed_dir / "c.csv", (1e9, 1e9))
    assert trend_feed.label_available_files(spark, *paths, n_before=5) == (1, 6, 2)
    assert trend_feed.label_available_files(spark, *paths, n_before=6) == (0, 6, 2)
    assert committed_mtimes == {
        file: file.stat().st_mtime_ns for file in committed_mtimes
    }


def test_follow_mode_keeps_table_readable_and_up_to_date(spark, tmp_path, target):
    original_bar, corrected_bar = EDGE_CASE_ROWS["price_bars"][1:3]
    data_dir = write_tables(tmp_path / "data", price_bars=[original_bar])
    table = prices.latest_bars_table(target.output)

    def wait_for_bar(bar):
        deadline = time.monotonic() + 60
        while get_sorted_rows(table.read(spark).select("arrival_id")) != [bar[:1]]:
            assert time.monotonic() < deadline and not stream_future.done()

    with ThreadPoolExecutor() as pool:
        follow_target = replace(target, follow=True)
        stream_future = pool.submit(
            prices.stream_latest_bars, spark, data_dir, follow_target
        )
        try:
            wait_for_bar(original_bar)
            write_tables(tmp_path / "data", price_bars=[corrected_bar])
            wait_for_bar(corrected_bar)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert stream_future.result().count() == 1


def test_stream_is_stopped_on_failure(spark, odd_dir, target):
    def failing_transform(batch_df):
        raise ValueError("this step is broken")

    table = BatchTable(target.output, "word string")
    with pytest.raises(StreamingQueryException, match="this step is broken"):
        stream_to_table(
            stream_table(spark, odd_dir, "stop_words"), table, target, failing_transform
        )
    assert not spark.streams.active


def test_batch_writes_are_idempotent_across_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = BatchTable(
        str(tmp_path), "key string, n long", sum_by_key, snapshot_every=2
    )
    batch_df = local_table(spark, [("a", 1)], "key string, n long")
    assert table.read(spark).isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(batch_df, batch_id)
        assert get_sorted_rows(table.read(spark)) == [("a", batch_id + 1)]
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) == 2
    with pytest.raises(RuntimeError, match="ahead"):
        table.write(batch_df, 0)


def test_prune_deletes_old_directories_from_current_run_only(spark, tmp_path):
    def open_table():
        return BatchTable(
            str(tmp_path), "n long", lambda df: df.selectExpr("sum(n) n"), 3
        )

    batch_df = local_table(spark, [(1,)], "n long")
    open_table().write(batch_df, 0)
    table = open_table()
    for batch_id in [*range(12), 11, 12]:
        table.write(batch_df, batch_id)
        table.prune(spark)
    assert get_sorted_rows(table.read(spark)) == [(13,)]
    assert sorted(int(batch_dir.name[-2:]) for batch_dir in tmp_path.iterdir()) == [
        0,
        8,
        9,
        10,
        11,
        12,
    ]
